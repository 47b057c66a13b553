"""Ticket matrix maintained from a stream of ticket rows.

Each micro-batch stores what its tickets say by themselves (email key,
contract month, category) as a partition of its own, which a replayed batch
replaces.  Accounts are looked up when the matrix is read: a ticket counts as
soon as the index knows its email, and follows an email to another account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.plans import tickets as T
from netledger.streaming.store import read_store, stream_state, table_glob, write_batch_partition

STORE_SCHEMA = "ord bigint, ticket_no string, email_key string, month int, category string, batch_id bigint"


def store_ticket_batch(batch: DataFrame, batch_id: int, store_path: str) -> None:
    write_batch_partition(T.keyed_tickets(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint")), store_path)


def matrix_from_store(stored: DataFrame, index: DataFrame) -> DataFrame:
    lists = T.ticket_lists(T.with_accounts(stored, index))
    return T.account_spine(T.shown_accounts(index, lists), T.ticket_arrays(lists)).select("account_id", *T.CELLS)


def run_ticket_stream(spark: SparkSession, source: str, index: DataFrame,
                      store_path: str, checkpoint_path: str, schema: str,
                      max_files_per_trigger: int = 1) -> DataFrame:
    """Drain the ticket rows available at ``source`` (a path or glob) into the ticket store; return the matrix."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))
    q = (stream.writeStream.foreachBatch(lambda df, batch_id: store_ticket_batch(df, batch_id, store_path))
               .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
    q.awaitTermination()
    return matrix_from_store(read_store(spark, store_path, STORE_SCHEMA), index.checkpoint(eager=True))


TICKET_SCHEMA = ", ".join(f"{c} string" for c in [
    "ticket_no", "cun", "title", "description", "creator", "client", "client_id", "custom_id", "email", "address",
    "phone", "mobile", "status", "priority", "complexity", "due_at", "created_at", "to_bill", "assignee",
    "main_category", "category", "finished_at", "closed_at"]) + ", ord bigint"


def ticket_matrix_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the ``ticket_exports`` table into its store; the resulting matrix."""
    from netledger.sources.registry import email_index
    from netledger.sources.sinks import output_root
    from netledger.tables import table_key, read_table
    source = table_glob(base_dir, "ticket_exports")
    run = stream_state(spark, source, output_root(spark, f"ticket_stream/{table_key(base_dir)}"))
    idx = email_index(read_table(spark, base_dir, "registry_docs"))
    return run_ticket_stream(spark, source, idx, f"{run}/tickets", f"{run}/checkpoint", TICKET_SCHEMA)
