"""Choosing snapshots and surviving rows.

Exports arrive as full snapshots stacked into one table, each row tagged with
its ``source_file`` and its position ``ord`` in that file.  Most jobs only
read the newest snapshot, and within it keep the last exported row of each
key.  These operators express both without a global sort or an unpartitioned
window: the snapshot choice is a one-row aggregate whose value is pushed
into the scan, and keep-last is a per-key top-1 that Spark limits before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by_name(df: DataFrame, name_col: str = "source_file") -> DataFrame:
    """Rows of the snapshot whose file name is greatest (string order).

    The newest name is found first (a one-row global ``max``, partial per
    partition) and enters the plan as a literal.  It reaches the Parquet scan
    as a pushed filter, so row groups of older snapshots are skipped by their
    statistics, and every branch of a job that reads the snapshot shares one
    identical scan that Spark can reuse.
    """
    newest = df.agg(F.max(name_col)).first()[0]
    return df.filter(F.col(name_col) == F.lit(newest))


def latest_by_mtime(df: DataFrame, name_col: str = "source_file",
                    mtime_col: str = "file_modified_at") -> DataFrame:
    """Rows of the snapshot modified last; ties go to the greater file name.

    The newest (time, name) pair is found first in one aggregate and enters
    the plan as two literals pushed into the scan.
    """
    best = F.max(F.struct(F.col(mtime_col).alias("m"), F.col(name_col).alias("n"))).alias("b")
    # The time travels as Spark's own text and is cast back to the column's
    # type, so no host or session time zone touches it.
    m, n = df.agg(best).select(F.col("b.m").cast("string"), F.col("b.n")).first()
    if m is None:
        return df.filter(F.lit(False))
    mtime_type = df.schema[mtime_col].dataType
    return df.filter((F.col(mtime_col) == F.lit(m).cast(mtime_type)) & (F.col(name_col) == F.lit(n)))


def newest_name(df: DataFrame, name_col: str = "source_file") -> DataFrame:
    """One row: the greatest file name and the number of rows it holds."""
    return latest_by_name(df, name_col).groupBy(name_col).agg(F.count(F.lit(1)).alias("row_count"))


def keep_last(df: DataFrame, keys: list, order: Column | str = "ord") -> DataFrame:
    """One row per key: the row with the greatest ``order`` (null keys group together).

    ``row_number() == 1`` over a key-partitioned window plans as a
    ``WindowGroupLimit``: each map task forwards only its top row per key, so
    a key repeated across many rows costs no more shuffle than a unique one.
    """
    order = F.col(order) if isinstance(order, str) else order
    w = Window.partitionBy(*keys).orderBy(order.desc())
    return (df.withColumn("__rn", F.row_number().over(w))
              .filter(F.col("__rn") == 1).drop("__rn"))
