"""Tables that jobs write to shared storage and read again.

Nothing stored is ever overwritten: each write makes a new version beside the earlier ones, and readers take the newest
complete one.  A job that is lost while writing therefore leaves the last version in force, and a rerun replaces it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from netledger.session import checkpoint_root


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder below ``spark.checkpoint.dir`` and read it again.

    What follows starts from stored files: lost executors cost no earlier work, and the planner knows the real size.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_version(folder: str) -> str:
    """A path below ``folder`` that sorts after all earlier ones."""
    return f"{folder.rstrip('/')}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, folder: str) -> DataFrame:
    """Store ``df`` as the newest version of the table in ``folder`` and read it back."""
    path = new_version(folder)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def complete_versions(spark: SparkSession, folder: str) -> list[str]:
    """The paths of all complete versions in ``folder``, which may be a pattern, the oldest first."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder.rstrip("/") + "/*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().getParent().toString() for f in found or [])


def newest_version(spark: SparkSession, folder: str) -> str | None:
    """The path of the newest complete version in ``folder``, or None."""
    return max(complete_versions(spark, folder), default=None)
