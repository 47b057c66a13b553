"""Text quality by positive-unlabelled learning: trusted good texts against web text of unknown quality."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netledger.llm.sampling import bounded_sample, chosen_texts
from netledger.storage import saved

SIGNS = b"#$%&*+<=>@[\\]^_`{|}~/"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Bins of each feature, by quantiles of the sample.
BINS = 16


def features(text: str) -> list[float]:
    """Rates of signs, capitals, exclamations, digits, sentence ends; word length and variety; repeated lines; length."""
    data, words = text.encode("utf-8", "replace"), text.split()
    size, count = max(len(data), 1), max(len(words), 1)
    rate = lambda chars: (len(data) - len(data.translate(None, chars))) / size
    seen = Counter(words)
    lines = text.split("\n")
    return [rate(SIGNS), rate(UPPER), rate(b"!?"), rate(b"0123456789"), rate(b"."), len(data) / count,
            len(seen) / count ** 0.8, max(seen.values(), default=0) / count, 1 - len(set(lines)) / len(lines), np.log1p(count)]


def class_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among the unlabelled: the least ratio of both samples' parts above any score.

    Above a score that no bad text reaches, unlabelled texts are good ones only. Parts of under 50 or a fifth of the positive
    texts are too few to tell.
    """
    cuts = np.quantile(positive, np.linspace(0, 0.8, 41))
    over = lambda scores: np.array([(scores >= c).mean() for c in cuts])
    ratio = over(unlabelled) / np.maximum(over(positive), 1e-9)
    return float(np.clip(ratio.min(), 0.01, 0.99))


def minimise(positive: np.ndarray, unlabelled: np.ndarray, width: int, prior: float | None, steps: int = 400) -> np.ndarray:
    """Weights of binned features that minimise the non-negative unbiased risk; without a prior, unlabelled counts as bad.

    A row holds the numbers of its active bins. The risk of bad texts is that of unlabelled ones less the good ones' share;
    where this falls below 0, the model fits noise, and a step goes back.
    """
    weights, mean, square = np.zeros(width), np.zeros(width), np.zeros(width)
    chance = lambda rows: 1 / (1 + np.exp(-weights[rows].sum(axis=1)))
    pull = lambda rows, by: np.bincount(rows.ravel(), np.repeat(by, rows.shape[1]), width) / len(rows)
    for step in range(1, steps + 1):
        p, u = chance(positive), chance(unlabelled)
        if prior is None:
            slope = pull(positive, p - 1) + pull(unlabelled, u)
        else:
            bad = -np.log1p(-np.minimum(u, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-12)).mean()
            slope = pull(unlabelled, u) - prior * pull(positive, p)
            slope = prior * pull(positive, p - 1) + slope if bad >= 0 else -slope
        slope += 1e-4 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


class QualityModel(NamedTuple):
    edges: np.ndarray
    weights: np.ndarray
    prior: float

    def bins(self, rows: np.ndarray) -> np.ndarray:
        found = [np.searchsorted(edges, column, "right") + i * BINS for i, (edges, column) in enumerate(zip(self.edges, rows.T))]
        return np.stack([*found, np.full(len(rows), len(self.edges) * BINS)], axis=1)

    def score(self, text: Column) -> Column:
        """From 0 to 1: how likely the whole text is good. Null counts as empty."""
        model = self

        @F.pandas_udf("double")
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                rows = np.array([features(t or "")[: len(model.edges)] for t in texts]).reshape(len(texts), len(model.edges))
                yield pd.Series(1 / (1 + np.exp(-model.weights[model.bins(rows)].sum(axis=1))), index=texts.index)

        return run(text)


def fit_quality(documents: DataFrame, positive: DataFrame, unlabelled: DataFrame, *, most: int = 10_000) -> QualityModel:
    """Learn from the ``documents (doc_id, text)`` that two tables of ``doc_id`` name, about ``most`` of each; null texts are left out.

    If either has no text, nothing tells good from bad, and every text scores 1.
    """

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t) for t in texts], index=texts.index, dtype=object)

    # Ids alone decide on the samples, so that only their texts are moved.
    chosen = [bounded_sample(ids.select("doc_id"), "doc_id", most).withColumn("good", F.lit(good)) for ids, good in ((positive, True), (unlabelled, False))]
    found = chosen_texts(documents, saved(chosen[0].union(chosen[1]))).select("good", F.xxhash64("doc_id").alias("k"), measured("text").alias("f")).toPandas()
    good, web = (np.array(rows.sort_values("k", kind="stable")["f"].tolist()) for rows in (found[found["good"].astype(bool)], found[~found["good"].astype(bool)]))
    if not len(good) or not len(web):
        return QualityModel(np.zeros((0, BINS - 1)), np.full(1, np.inf), 1.0)
    edges = np.quantile(web, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    model = QualityModel(edges, np.zeros(0), 0.0)
    good, web, width = model.bins(good), model.bins(web), len(edges) * BINS + 1
    # Each half is scored by the other half's weights, which can't know its rows by heart.
    halves = [minimise(good[i::2], web[i::2], width, None) for i in (0, 1)]
    scores = [np.concatenate([halves[1 - i][rows[i::2]].sum(axis=1) for i in (0, 1)]) for rows in (good, web)]
    prior = class_prior(*scores)
    return model._replace(weights=minimise(good, web, width, prior), prior=prior)
