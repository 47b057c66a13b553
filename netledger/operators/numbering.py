"""Gapless consecutive numbering without a single-partition sort.

A global ``row_number()`` window moves every row into one task.  Instead,
rows are cut into buckets by a monotone function of the ordering key, each
bucket is counted (a small aggregate), the bucket counts are prefix-summed
(a table with one row per bucket, bounded by ``max_buckets``), and each row's
number is its bucket's offset plus its rank inside the bucket.  Buckets are
ordinary shuffle partitions, so the work spreads over the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netledger.session import checkpoint_root

DEFAULT_BUCKETS = 1024


def number_rows(df: DataFrame, order_col: str, start: Column | int = 1,
                out_col: str = "row_no", max_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``out_col``: consecutive numbers from ``start`` following ``order_col`` ascending.

    ``order_col`` must be a unique, non-null integer key (such as a row's
    position in its export).  ``start`` may be a literal or a scalar column.
    The key's bounds are fetched once (a one-row aggregate) and enter the
    plan as literals, so a row's bucket is a pure function of its key: a
    retried task puts every row in the same bucket again.
    """
    key = F.col(order_col)
    lo, hi = df.agg(F.min(key), F.max(key)).first()
    if lo is None:
        return df.withColumn(out_col, F.lit(None).cast("bigint"))
    width = max(1, (hi - lo) // max_buckets + 1)
    bucketed = df.withColumn("__bucket", F.expr(f"(`{order_col}` - {lo}) div {width}"))
    counts = bucketed.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    # At most ``max_buckets`` rows: the running sum over them is cheap.
    offsets = counts.select(
        "__bucket",
        (F.sum("__n").over(Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__before"))
    start_col = F.lit(start) if isinstance(start, int) else start
    within = Window.partitionBy("__bucket").orderBy(key)
    numbered = bucketed.withColumn("__rank", F.row_number().over(within))
    return (numbered.join(F.broadcast(offsets), "__bucket")
                    .withColumn(out_col, (start_col + F.coalesce(F.col("__before"), F.lit(0))
                                          + F.col("__rank") - 1).cast("bigint"))
                    .drop("__bucket", "__rank", "__before"))


def account_label(n) -> Column:
    """Account number as shown to the regulator: ``A`` and six or more digits."""
    c = F.col(n) if isinstance(n, str) else n
    return F.format_string("A %06d", c)


def positions(df: DataFrame, order_cols: list, out_col: str = "position",
              partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: 1-based position of each row in the global order of ``order_cols``.

    Rows are range-partitioned on the order (Spark samples the keys to cut
    balanced ranges), each range is counted, the counts are prefix-summed
    over one row per range, and rows are ranked within their range.  No step
    gathers all rows in one task.  Needs ``spark.checkpoint.dir``.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    # Counts and ranks must see the same ranges.  Range boundaries come from
    # sampling, so the partitioned rows are written once (a reliable
    # checkpoint in the shared checkpoint folder) and both branches read them.
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(n, *order_cols).withColumn("__range", F.spark_partition_id()) \
               .checkpoint(eager=True)
    counts = ranged.groupBy("__range").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__range",
        F.sum("__n").over(Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)).alias("__before"))
    within = Window.partitionBy("__range").orderBy(*order_cols)
    ranked = ranged.withColumn("__rank", F.row_number().over(within))
    return (ranked.join(F.broadcast(offsets), "__range")
                  .withColumn(out_col, (F.coalesce(F.col("__before"), F.lit(0)) + F.col("__rank")).cast("int"))
                  .drop("__range", "__rank", "__before"))
