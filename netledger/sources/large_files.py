"""Raw exports of any size, read in blocks by many tasks at once.

A quoted cell may hold line breaks, so whether a line begins a record depends
on all quotes before it.  Each line says what it does to an open quote: keep,
flip or set it.  These effects are added up within blocks, then over the
blocks' totals, so that no task sees more than one block of a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netledger.sources.files import INVOICE_ALIASES, alias_positions, bound_columns, delimiter, ends_in_quotes, header_line, split_cells, split_records
from netledger.storage import saved

BLOCK = ["path", "block"]


def _over_blocks(lines: DataFrame, totals: dict[str, Column], before: dict[str, Column]) -> DataFrame:
    """Lines with what ``before`` makes of the earlier blocks' ``totals``, in a window over the file's blocks."""
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy(BLOCK).agg(*[c.alias(k) for k, c in totals.items()])
    return lines.join(saved(blocks.select(*BLOCK, *[c.over(earlier).alias(k) for k, c in before.items()])), BLOCK)


def _last(c: str) -> Column:
    return F.last(c, ignorenulls=True)


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the files at ``path``: ``path, block, seq, text, sep``; each file in its own encoding."""
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"), F.col("value").cast("binary").alias("line"))
    raw = saved(raw)
    valid = F.is_valid_utf8(F.col("line").cast("string"))
    files = raw.groupBy("path").agg(F.bool_and(valid).alias("utf8"), F.min_by(F.struct("seq", "line"), F.struct("block", "seq")).alias("first"))
    decoded = lambda c: F.when(F.col("utf8"), F.col(c).cast("string")).otherwise(F.decode(c, "ISO-8859-1"))
    unmarked = lambda c: F.regexp_replace(decoded(c), "^\ufeff", "")
    files = saved(files.select("path", "utf8", F.col("first.seq").alias("top"), delimiter(header_line(unmarked("first.line"))).alias("sep")))
    text = F.when(F.col("seq") == F.col("top"), unmarked("line")).otherwise(decoded("line"))
    return raw.join(files, "path").select(*BLOCK, "seq", text.alias("text"), "sep")


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Lines with their number in the file and ``record_line``, the number of the line on which their record begins."""
    so_far = Window.partitionBy(BLOCK).orderBy("seq")
    above = so_far.rowsBetween(Window.unboundedPreceding, -1)
    outside, inside = ends_in_quotes(F.col("text"), F.col("sep")), ends_in_quotes(F.concat(F.lit('"'), "text"), F.col("sep"))
    lines = saved(lines.withColumn("outside", outside.cast("int")).withColumn("inside", inside.cast("int")))

    flips = (F.col("outside") > F.col("inside")).cast("int")
    lines = _over_blocks(lines.withColumn("flip", flips), {"n": F.count("*"), "f": F.sum("flip")}, {"n": F.sum("n"), "f": F.sum("f")})
    lines = (lines.withColumn("line_no", F.coalesce("n", F.lit(0)) + F.row_number().over(so_far))
             .withColumn("flips", F.coalesce("f", F.lit(0)) + F.sum("flip").over(so_far)).drop("n", "f"))

    # A line with one outcome settles the state; later flips are counted from there.
    lines = lines.withColumn("settled", F.when(F.col("outside") == F.col("inside"), F.col("outside") + F.col("flips")))
    lines = _over_blocks(lines, {"s": F.max_by("settled", F.when(F.col("settled").isNotNull(), F.col("seq")))}, {"s": _last("s")})
    state = F.coalesce(_last("settled").over(above), "s", F.lit(0)) + F.col("flips") - F.col("flip")
    lines = lines.withColumn("begins", F.when(state % 2 == 0, F.col("line_no"))).select(*BLOCK, "seq", "text", "sep", "line_no", "begins")

    lines = _over_blocks(saved(lines), {"b": F.max("begins")}, {"b": F.max("b")})
    return lines.select("path", "sep", "line_no", "text", F.coalesce(_last("begins").over(so_far), "b").alias("record_line"))


def large_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The data records of the CSV files at ``path``: ``path, line_no, cells, header``.

    The same records as ``csv_records`` gives for whole files; ``line_no`` is
    the line on which a record begins. Only a single record must fit in
    memory. Lines end in a line feed; a lone carriage return also ends a
    record, and such records share their line's number. A quoted cell that is
    never closed runs to the end of the file, without its last line feed.
    """
    pieces = F.array_sort(F.collect_list(F.struct("line_no", "text")))
    texts = numbered_lines(text_lines(spark, path)).groupBy("path", "sep", "record_line").agg(pieces.alias("lines"))
    text = F.array_join(F.transform("lines", lambda x: x["text"]), "\n")
    records = saved(texts.select("path", "sep", F.col("record_line").alias("line_no"), F.posexplode(split_records(text, F.col("sep"))).alias("at", "record")))
    place = F.struct("line_no", "at")
    headers = records.groupBy("path").agg(F.min(place).alias("top"), F.min_by(split_cells(F.col("record"), F.col("sep")), place).alias("header"))
    return (records.join(saved(headers), "path").filter(place > F.col("top"))
            .select("path", "line_no", split_cells(F.col("record"), F.col("sep")).alias("cells"), "header"))


def large_conformed_invoices(spark: SparkSession, path: str, aliases: dict = INVOICE_ALIASES) -> DataFrame:
    """Invoice records of large exports under canonical columns (``missing`` lists absent required columns)."""
    records = alias_positions(large_csv_records(spark, path), aliases)
    return records.select("path", "line_no", *bound_columns(aliases), "missing")
