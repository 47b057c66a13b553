"""Jobs over a folder of tables: each runs one operator of this package over its whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netledger.llm.credentials import KINDS, secrets
from netledger.llm.decontaminate import contamination
from netledger.llm.language import fit_languages
from netledger.llm.ngram_join import near_duplicates
from netledger.llm.packing import pack
from netledger.llm.quality import QualityModel, fit_quality
from netledger.llm.token_alignment import Tokenizers, align, with_support
from netledger.llm.toxicity import ToxicityModel, fit_toxicity
from netledger.llm.url_filter import Rule, judge_urls
from netledger.llm.vector_search import top_products
from netledger.llm.warc import derivatives, responses
from netledger.storage import saved

#: Scores from which a text counts as toxic, or as good.
CERTAIN = 0.7
URL_RULES = (Rule("block", "net/"), Rule("allow", "example.net/en/"), Rule("block", "example.com/de/"), Rule("allow", "org/fr/"))
#: When the stored pages were fetched; the table doesn't tell.
PAGES_DATE = "2024-01-01T00:00:00Z"


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    return fit_toxicity(documents, labels.where(~_held_out(3, 1)).select("doc_id", F.col("toxic").alias("label")))


def quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    ids = documents.select("doc_id").where(~_held_out(4, 2))
    return fit_quality(documents, ids.join(labels.where("quality = 1"), "doc_id", "left_semi"), ids.join(labels, "doc_id", "left_anti"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's toxicity, whether it was kept from training, and the verdict."""
    documents = _table(spark, base_dir, "documents")
    scored = toxicity_model(documents, _table(spark, base_dir, "labels")).score(documents.select("doc_id", "text"))
    return scored.select("doc_id", _held_out(3, 1).alias("held_out"), "score", (F.col("score") >= CERTAIN).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's quality, whether it was kept from training, and the verdict."""
    documents = _table(spark, base_dir, "documents")
    model = quality_model(documents, _table(spark, base_dir, "labels"))
    scored = documents.select("doc_id", _held_out(4, 2).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= CERTAIN).cast("int"))


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document stands in 13-word windows of benchmark items."""
    found = contamination(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256).alias("items_sha256"), "contaminated")


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return near_duplicates(_table(spark, base_dir, "documents"), words=3, percent=90)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its tokens."""
    pieces = pack(_table(spark, base_dir, "documents"), tokenizer_path())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rule that decides on each page's URL, and its verdict."""
    return judge_urls(_table(spark, base_dir, "pages"), URL_RULES)


def page_derivatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metadata and plain-text records of all stored pages."""
    return derivatives(responses(_table(spark, base_dir, "pages"), PAGES_DATE))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 vectors of highest inner product for every twentieth vector."""
    return top_products(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's language, and whether it was kept from training."""
    documents = _table(spark, base_dir, "documents")
    model = fit_languages(documents.where(~_held_out(4, 2)))
    found = documents.select("doc_id", _held_out(4, 2).alias("held_out"), model.identify(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many secrets of each kind each document holds, and where."""
    found = secrets(_table(spark, base_dir, "documents"))
    places = lambda rows: F.concat_ws(",", F.transform(rows, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    by_pattern = F.filter("secrets", lambda s: s["kind"].isin(*KINDS[:3]))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(places(by_pattern).cast("binary"), 256).alias("base_sha256"), places("secrets").alias("spans"),
                        *map(count, KINDS[3:]))


def document_token_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each document's tokens by two tokenizers cover each other, and how common its links are in the corpus."""
    folder = os.environ["TOKENIZER_DIR"]
    tokenizers = Tokenizers.load(tokenizer_path(), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    links = saved(align(_table(spark, base_dir, "documents"), tokenizers).withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256"))
    return with_support(links).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
