"""Toxic texts, told by gradient-boosted trees over dense features, with isotonic calibration."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netledger.llm.sampling import chosen_texts, sample_of_each
from netledger.storage import saved

WORD = re.compile(r"[^\W\d_]+")
#: Words with signs or digits in place of letters. A match begins with the first of some letters, so long words are read once.
DISGUISED = re.compile(r"(?<![^\W\d_])[^\W\d_]++[0-9@$*!|]++[^\W\d_][\w@$*!|]*+")
LETTERS = str.maketrans("01345@$!|", "oieasasil")
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti tus usted ustedes".split())
#: Lengths of word beginnings that the lexicon may hold, besides whole words.
STEMS = (4, 5, 6)
#: Terms that a task counts before it hands them on.
COUNTED = 50_000
#: Words between an abusive word and the second person at most.
NEAR = 4
#: Columns that scoring adds and drops again.
FEATURES, RAW, CALIBRATED = "toxicity_features", "toxicity_raw", "toxicity_calibrated"
TREE_COLUMNS = VOTES, CHANCES, GUESS = "toxicity_votes", "toxicity_chances", "toxicity_guess"
#: Shares of clean and toxic rows in a sample.
SHARES = {0: 5 / 6, 1: 1 / 6}


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of ``(half, label, text)``, how many texts hold each word and word beginning (ending in ``-``), in parts to add up."""

    def rows(seen: Counter) -> pa.RecordBatch:
        halves, labels, terms = zip(*seen) if seen else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(halves, pa.int32()), pa.array(labels, pa.int32()), pa.array(terms, pa.string()), pa.array(seen.values(), pa.int64())],
                                          ["half", "label", "term", "texts"])

    seen = Counter()
    for batch in batches:
        for half, label, text in zip(*batch.columns):
            words = set(WORD.findall(text.as_py().lower()))
            key = half.as_py(), label.as_py()
            seen.update((*key, t) for t in words | {f"{w[:n]}-" for n in STEMS for w in words if len(w) >= n})
            if len(seen) > COUNTED:
                yield rows(seen)
                seen.clear()
    yield rows(seen)


def learn_lexicons(texts: DataFrame) -> list[frozenset[str]]:
    """Terms that toxic texts hold far more often than chance allows: in all of ``texts (half, label, text)``, and in each half."""
    rows = {(r["half"], r["label"]): r["count"] for r in texts.groupBy("half", "label").count().collect()}
    terms = saved(texts.select("half", "label", "text").mapInArrow(count_terms, "half int, label int, term string, texts long"))
    found = []
    for halves in ((0, 1), (0,), (1,)):
        total = sum(n for (half, _), n in rows.items() if half in halves)
        share = sum(n for (half, label), n in rows.items() if half in halves and label) / max(total, 1)
        counts = terms.where(F.col("half").isin(*halves)).groupBy("term").agg(F.sum("texts").alias("seen"), F.sum(F.col("texts") * F.col("label")).alias("toxic"))
        chance = 6 * F.sqrt(F.col("seen") * share * (1 - share))
        found.append(frozenset(r[0] for r in counts.where((F.col("toxic") > 0.8 * F.col("seen")) & (F.col("toxic") - F.col("seen") * share > chance)).select("term").collect()))
    return found


def features(text: str, lexicon: frozenset[str]) -> list[float]:
    low = text.lower()
    words = WORD.findall(low)
    stems = tuple({len(t) - 1 for t in lexicon if t[-1] == "-"})
    hits = [i for i, w in enumerate(words) if w in lexicon or any(f"{w[:n]}-" in lexicon for n in stems)]
    disguised = DISGUISED.findall(low)
    plain = [w.translate(LETTERS).replace("*", "") for w in disguised]
    hidden = sum(w in lexicon or any(f"{w[:n]}-" in lexicon for n in stems) for w in plain)
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR) : i + NEAR + 1]) for i in hits)
    size, count = max(len(text), 1), max(len(words), 1)
    letters = text.encode("utf-8", "replace")
    capitals = len(letters) - len(letters.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    marks = len(letters) - len(letters.translate(None, b"!?.,;:*#$%&@"))
    return [float(len(hits)), len(hits) / count, near / count, float(hidden), len(disguised) / count, capitals / size, marks / size,
            text.count("!") / size, math.log1p(len(words))]


class ToxicityModel(NamedTuple):
    lexicon: frozenset[str]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float

    def score(self, documents: DataFrame, text: str = "text", score: str = "score") -> DataFrame:
        """``documents`` with a column from 0 to 1: how likely the whole text is toxic. Null texts count as empty.

        A column named ``score`` is replaced; names beginning with ``toxicity_`` are reserved.
        """
        if self.trees is None:
            return documents.withColumn(score, F.lit(self.share))
        rows = documents.withColumn(FEATURES, array_to_vector(_features(self.lexicon)(F.col(text))))
        raw = self.trees.transform(rows).withColumn(RAW, vector_to_array(CHANCES)[1])
        found = self.calibration.transform(raw).withColumn(score, F.least(F.greatest(F.col(CALIBRATED), F.lit(0.0)), F.lit(1.0)))
        return found.drop(FEATURES, *TREE_COLUMNS, RAW, CALIBRATED)


def _features(lexicon: frozenset[str]):
    @F.pandas_udf("array<double>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([features(t or "", lexicon) for t in texts], index=texts.index, dtype=object)

    return run


def fit_toxicity(documents: DataFrame, labels: DataFrame, *, most: int = 12_000) -> ToxicityModel:
    """Learn from ``documents (doc_id, text)`` and their ``labels (doc_id, label)``, of which about ``most`` are used.

    Null texts, labels and ids are left out. Up to a sixth of the rows are toxic ones, and up to 100 in any case, however rare
    they are; the calibration weighs each row by how many it stands for. The trees see each half of the rows through a lexicon
    learnt from the other half, and the calibration has rows of its own, so that none takes another's memory for skill. Unless
    both labels occur, and in all parts, the model knows only their share.
    """
    # Ids and labels alone decide on the sample, so that only its texts are moved.
    labels = labels.where("label IS NOT NULL").select("doc_id", F.col("label").cast("int").alias("label"))
    chosen = saved(sample_of_each(labels.join(documents.select("doc_id"), "doc_id", "left_semi"), "doc_id", "label", most, SHARES))
    rows = chosen_texts(documents, chosen).withColumn("part", F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(10)).cast("int"))
    rows = saved(rows.withColumn("half", F.col("part") % 2))
    counts = [r.asDict() for r in rows.groupBy("part", "label").agg(F.sum("weight").alias("weight")).collect()]
    weight = sum(r["weight"] for r in counts)
    share = sum(r["weight"] for r in counts if r["label"]) / weight if weight else 0.0
    parts = (lambda p: p % 2 == 0), (lambda p: p % 2), (lambda p: p < 7), (lambda p: p >= 7)
    if any(len({r["label"] for r in counts if part(r["part"])}) < 2 for part in parts):
        return ToxicityModel(frozenset(), None, None, share)
    lexicon, *halves = learn_lexicons(rows)
    seen = F.when(F.col("half") == 0, _features(halves[1])(F.col("text"))).otherwise(_features(halves[0])(F.col("text")))
    known = saved(rows.select("part", "weight", F.col("label").cast("double").alias("label"), seen.alias("f")))
    known = known.select("part", "weight", "label", array_to_vector("f").alias(FEATURES)).coalesce(2)
    trees = GBTClassifier(featuresCol=FEATURES, predictionCol=GUESS, maxIter=15, maxDepth=3, stepSize=0.3, seed=7)
    trees = trees.setRawPredictionCol(VOTES).setProbabilityCol(CHANCES).fit(known.where("part < 7"))
    raw = trees.transform(known.where("part >= 7")).select("label", "weight", vector_to_array(CHANCES)[1].alias(RAW))
    calibration = IsotonicRegression(featuresCol=RAW, labelCol="label", weightCol="weight", predictionCol=CALIBRATED).fit(raw)
    return ToxicityModel(lexicon, trees, calibration, share)
