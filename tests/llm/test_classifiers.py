"""Classifiers on documents kept from their training, and on tables that teach nothing."""

import os
import time

import pytest
from pyspark.sql import functions as F

from netledger.llm import jobs
from netledger.llm.language import fit_languages
from netledger.llm.quality import fit_quality
from netledger.llm.toxicity import features, fit_toxicity
from netledger.llm.warc import plain_text

ODD = [(1, None, "x"), (2, "", "x"), (3, "123 ...", "x"), (4, "word " * 40_000, "x"), (None, "Some text.", "x")]


@pytest.fixture(scope="module")
def large(data_root):
    return os.path.join(data_root, "sf0.1")


def accuracy(spark, found, base, label, value):
    rows = found.where("held_out").join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").where(F.col(label) == value)
    return rows.agg(F.avg((F.col("predicted") == value).cast("int"))).first()[0]


def test_toxic_documents_are_told_from_clean_ones(spark, large):
    found = jobs.document_toxicity(spark, large).cache()
    assert accuracy(spark, found, large, "toxic", 1) > 0.8 and accuracy(spark, found, large, "toxic", 0) > 0.99


def test_junk_is_told_from_good_text(spark, large):
    found = jobs.document_quality(spark, large).cache()
    assert accuracy(spark, found, large, "quality", 0) > 0.8 and accuracy(spark, found, large, "quality", 1) > 0.98


def test_languages_of_unseen_documents(spark, large):
    found = jobs.document_languages(spark, large).where("held_out").join(spark.read.parquet(f"{large}/documents.parquet"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_rare_classes_are_learnt_from_large_tables(spark, large):
    texts = spark.read.parquet(f"{large}/documents.parquet")
    rare = texts.where("lang = 'fr'").limit(40).cache()
    model = fit_languages(texts.where("lang = 'en'").union(rare), most=200)
    assert rare.where(model.identify(F.col("text")).lang == "fr").count() > 35
    # Made-up abuse: one row in a hundred.
    toxic = F.col("doc_id") % 100 == 0
    labelled = texts.select("doc_id", F.concat("text", F.when(toxic, " you vile oaf").otherwise("")).alias("text"), toxic.cast("int").alias("label"))
    scored = fit_toxicity(labelled, labelled, most=600).score(labelled).groupBy("label").agg(F.avg("score"), F.count("*"))
    found = {r[0]: r[1:] for r in scored.collect()}
    assert found[1][0] > 0.7 and found[0][0] < 0.02


def test_odd_rows_and_nothing_to_learn(spark, large):
    odd = spark.createDataFrame(ODD, "doc_id long, text string, raw string")
    texts = spark.read.parquet(f"{large}/documents.parquet").limit(300)
    language = fit_languages(texts)
    assert [r[0].lang for r in odd.select(language.identify(F.col("text"))).collect()][:3] == ["und"] * 3
    junk = fit_quality(texts, texts, texts)
    assert odd.select(junk.score(F.col("text")).alias("s")).where("s BETWEEN 0 AND 1").count() == len(ODD)
    labelled = texts.select("doc_id", F.concat("text", F.when(F.col("doc_id") % 3 == 0, " you vile oaf").otherwise("")).alias("text"), (F.col("doc_id") % 3 == 0).cast("int").alias("label"))
    scored = fit_toxicity(labelled, labelled).score(odd)
    assert scored.columns == [*odd.columns, "score"] and scored.where("score BETWEEN 0 AND 1").count() == len(ODD)
    none = texts.limit(0)
    assert {r[0].lang for r in odd.select(fit_languages(none).identify(F.col("text"))).collect()} == {"und"}
    assert {r[0] for r in odd.select(fit_quality(none, none, none).score(F.col("text"))).collect()} == {1.0}
    assert {r.score for r in fit_toxicity(none, none.withColumn("label", F.lit(1))).score(odd).collect()} == {0.0}


@pytest.mark.parametrize("read, text", [(lambda t: features(t, frozenset({"oaf", "vile-"})), "a" * 10**6), (lambda t: features(t, frozenset()), "a@" * 10**6),
                                        (plain_text, "<p " * 350_000), (plain_text, "<b" * 500_000)])
def test_very_long_words_and_unclosed_tags_take_linear_time(read, text):
    begun = time.process_time()
    read(text)
    assert time.process_time() - begun < 3
