"""From raw documents to packed training sequences.

``run`` applies the stages in order. Each takes what the one before kept, writes its result as a table and reads it again, so
that a lost executor costs one stage at most. Column names that begin with ``pipeline_`` or ``toxicity_`` are reserved.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.llm import jobs
from netledger.llm.decontaminate import contamination
from netledger.llm.ngram_join import few, near_duplicates
from netledger.llm.packing import pack
from netledger.storage import saved

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: A key of each row, as ids may repeat or be null, or of each text.
ROW = "pipeline_row"

#: Rows that Python workers get at once: whole texts are long.
ROWS = "1000"


def short_batches(stage: Stage) -> Stage:
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS)
        return stage(spark, docs, sf_dir)

    return run


@short_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that aren't surely toxic."""
    model = jobs.toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return model.score(docs, score="pipeline_score").where(F.col("pipeline_score") < jobs.CERTAIN).drop("pipeline_score")


@short_batches
def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents of good quality."""
    model = jobs.quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(model.score(F.col("text")) >= jobs.CERTAIN)


@short_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, of the smallest id, of each group that shares four fifths of its five-word shingles.

    Ids may repeat or be null, so rows get keys of their own, in the order of their ids. These are stored, as a second run could
    number rows anew.
    """
    order = [F.col("doc_id").asc_nulls_last(), F.col(ROW)]
    rows = docs.withColumn(ROW, F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    rows = saved(rows.withColumn(ROW, F.monotonically_increasing_id()))
    copies = near_duplicates(rows, id_column=ROW).where(F.col(ROW) != F.col("component_id"))
    return rows.join(copies.select(ROW), ROW, "left_anti").drop(ROW)


@short_batches
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents of which less than a twentieth stands in benchmark items.

    That depends on the text alone, so texts are told apart by a digest, and rows need no key.
    """
    digest = F.unhex(F.md5("text"))
    found = contamination(docs.select(digest.alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    found = few(saved(found.where("contaminated").select(F.col("doc_id").alias(ROW)).distinct()))
    return docs.join(found, digest == found[ROW], "left_anti")


@short_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 1,024 tokens."""
    return pack(docs, jobs.tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_junk),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
