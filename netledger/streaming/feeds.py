"""Latest submission per project and month, kept up to date from a stream.

Submissions may arrive in any order and late.  Each micro-batch stores the
latest submission of every project month in it, as a partition of its own,
and the latest of these is the one in force: the one with the greatest
``received_at``, then the greatest ``feed_id``.  The stream's checkpoint
records which input files were committed, so a restart neither loses nor
repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.operators.snapshots import keep_last
from netledger.streaming.store import read_store, stream_state, table_glob, write_batch_partition
from netledger.tables import table_key

FEED_COLUMNS = ["project_id", "period", "feed_id", "received_at"]
FEED_SCHEMA = "feed_id bigint, project_id string, period string, received_at timestamp_ntz, body string"


STORE_SCHEMA = "project_id string, period string, feed_id bigint, received_at timestamp_ntz, batch_id bigint"


def latest_submissions(rows: DataFrame) -> DataFrame:
    return keep_last(rows.select(*FEED_COLUMNS), ["project_id", "period"], F.struct("received_at", "feed_id"))


def store_feed_batch(batch: DataFrame, batch_id: int, store_path: str) -> None:
    write_batch_partition(latest_submissions(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint")), store_path)


def run_feed_upsert(spark: SparkSession, source: str, store_path: str,
                    checkpoint_path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Drain the submissions available at ``source`` (a path or glob) into the store; return the latest of each project month."""
    stream = (spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))
    q = (stream.writeStream.foreachBatch(lambda df, batch_id: store_feed_batch(df, batch_id, store_path))
               .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
    q.awaitTermination()
    return latest_submissions(read_store(spark, store_path, STORE_SCHEMA))


def feed_upsert_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the ``project_feeds`` table into its store; the latest feed per project month."""
    from netledger.sources.sinks import output_root
    source = table_glob(base_dir, "project_feeds")
    run = stream_state(spark, source, output_root(spark, f"feed_upsert/{table_key(base_dir)}"))
    return run_feed_upsert(spark, source, f"{run}/store", f"{run}/checkpoint")
