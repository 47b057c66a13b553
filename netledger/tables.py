"""Access to the input tables, one Parquet dataset per table name."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Tables whose rows need heavy per-row work before any shuffle: invoice text
# (money and date parsing), whole raw files (decoding, CSV splitting), saved
# HTML pages (row and cell extraction) and free-form JSON submissions.
HEAVY_ROW_TABLES = frozenset({"invoice_rows", "export_files", "listing_pages", "project_feeds"})


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``.

    Tables with heavy per-row work are spread over the cluster when they
    read as too few splits (see ``spread``).
    """
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    return spread(df) if name in HEAVY_ROW_TABLES else df


def spread(df: DataFrame, key: str | None = None) -> DataFrame:
    """Hash-spread a table that reads as fewer splits than the cluster has cores.

    Exports often arrive as a few files of one row group each; such a file
    is scanned by a single task, and every per-row step before the first
    shuffle (cleansing, date and money parsing) would run on one core.  A
    table with at least as many splits as cores is returned unchanged, so
    large inputs pay no extra shuffle.  The spread hashes the table's key
    (its first column, unique in every input table), which is deterministic
    on retry without the local sort a round-robin repartition needs.
    Filters and column pruning still reach the scan below the repartition.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, F.col(key or df.columns[0]))


def table_key(base_dir: str) -> str:
    """A folder name for the state kept of one input folder, the same in every run."""
    return hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:16]
