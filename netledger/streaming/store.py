"""Tables that streams keep, one partition per micro-batch.

A batch writes only its own partition, which its replay replaces, and never
one that it or another has read.  Whatever a stream keeps is a view of all
partitions, so an interrupted batch loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from netledger.storage import new_version


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_store(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The stored rows of all batches; none before the first one."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def write_batch_partition(df: DataFrame, path: str, batch_col: str = "batch_id") -> None:
    """Write one batch's rows into its own partition; a retry replaces it."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(batch_col).parquet(path))


def table_glob(base_dir: str, name: str) -> str:
    """A table as a stream's source, be it one file or a folder of files.

    A stream takes a plain path for a folder; the brackets make it a pattern, which may also match a file.
    """
    return f"{base_dir.rstrip('/')}/{name}.parque[t]"


def stream_state(spark: SparkSession, source: str, folder: str) -> str:
    """The path below ``folder`` for the store and ``checkpoint`` of a stream of all files at ``source``.

    A stream skips the paths it has read.  If one of them was replaced or removed since, what is stored no longer matches
    the source, and a new path makes the stream start afresh.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path
    pattern = path(f"{folder.rstrip('/')}/*/checkpoint")
    states = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    newest = max((s.getPath().getParent().toString() for s in states or []), default=None)
    if newest is None:
        return new_version(folder)
    log = f"{newest}/checkpoint/sources/0"
    if not path_exists(spark, log):
        return newest
    read = spark.read.schema("path string, timestamp bigint").json(log).where("path IS NOT NULL")
    try:
        files = spark.read.format("binaryFile").load(source).select("path", F.unix_millis("modificationTime"))
        found = {tuple(f) for f in files.toLocalIterator()}
    except AnalysisException:
        found = set()  # nothing is left at the source
    same = all((path(jvm.java.net.URI(f.path)).toString(), f.timestamp) in found for f in read.toLocalIterator())
    return newest if same else new_version(folder)
