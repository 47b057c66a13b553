"""Weekly installation reports run once per arriving orders export.

A micro-batch holds all order rows that have arrived, of one export or several, in any number of files.  Its exports are reported
in the order of their names, each against the state that the commits before it left (``netledger.sources.ledger``).  A commit is
named for its export and batch: a batch that runs again finds its commits and repeats none, and rows of an export that arrive late
are reported with their own batch.  So restarts neither renumber nor lose anybody.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.plans.weekly import WeeklyTables, report_export
from netledger.sources.ledger import WeeklyLedger
from netledger.sources.sinks import output_root
from netledger.streaming.store import stream_state, table_glob
from netledger.tables import read_table, table_key


def report_batch(ledger: WeeklyLedger, orders: DataFrame, batch_id: int, tables: WeeklyTables) -> None:
    """Report the exports among ``orders`` one after another; contracts, clients and devices are looked up in tables made once."""
    names = orders.select("source_file").where("source_file IS NOT NULL").distinct().collect()  # one for each export
    lookups = tables.lookups()
    if len(names) > 1:
        lookups = lookups.stored()
    for name in sorted(row[0] for row in names):
        report_export(ledger, f"{name} {batch_id:09d}", orders.where(F.col("source_file") == name), lookups)


def run_weekly_stream(spark: SparkSession, source: str, schema: str, tables: WeeklyTables, registry_docs: DataFrame, folder: str) -> WeeklyLedger:
    """Report every orders export available at ``source`` (a path or glob); ledger and checkpoint lie in ``folder``."""
    ledger = WeeklyLedger(spark, f"{folder}/ledger", registry_docs)
    stream = spark.readStream.schema(schema).parquet(source).writeStream
    query = (stream.foreachBatch(lambda orders, batch_id: report_batch(ledger, orders, batch_id, tables))
             .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return ledger


def weekly_report_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the ``install_orders`` table; everybody reported, with the account number and the export that brought them.

    A later call goes on from where the last one stopped.
    """
    source = table_glob(base_dir, "install_orders")
    folder = stream_state(spark, source, output_root(spark, f"weekly_stream/{table_key(base_dir)}"))
    schema = read_table(spark, base_dir, "install_orders").schema
    ledger = run_weekly_stream(spark, source, schema, WeeklyTables.read(spark, base_dir), read_table(spark, base_dir, "registry_docs"), folder)
    records = ledger.records().withColumn("source_file", F.regexp_replace("source_file", r" \d+$", ""))
    return records.select("source_file", "ord", "order_id", "national_id", "email", "full_name", "serial", "account_no", "account_id")
