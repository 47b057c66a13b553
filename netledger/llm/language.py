"""Language of texts: the nearest of several centroids per language, over TF-IDF vectors of character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netledger.llm.sampling import sample_of_each
from netledger.llm.shingles import text_buffer

#: Places of an n-gram vector; n-grams of two and three bytes are hashed to them.
WIDTH = 2048
#: Texts whose vectors are held at once.
ROWS = 200


def ngram_counts(texts: list[str]) -> np.ndarray:
    """Damped counts of the n-grams of lower-cased whole texts."""
    data, offsets = text_buffer(pa.array([t.lower() for t in texts], pa.large_string()))
    data = data.astype(np.uint32)
    owner = np.repeat(np.arange(len(texts), dtype=np.int64) * WIDTH, np.diff(offsets))
    total = np.zeros(len(texts) * WIDTH)
    for size in (2, 3):
        code = np.zeros(max(len(data) - size + 1, 0), np.uint32)
        for i in range(size):
            code = code * np.uint32(257) + data[i : i + len(code)]
        code = code * np.uint32(2654435761) + np.uint32(size * 40503) >> np.uint32(21)
        inside = owner[: len(code)] == owner[size - 1 :][: len(code)]
        total += np.bincount((owner[: len(code)] + code)[inside], minlength=len(total))
    return np.sqrt(total).reshape(len(texts), WIDTH)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def cluster(rows: np.ndarray, count: int, turns: int = 15) -> np.ndarray:
    """Centroids of unit vectors by cosine; the first lies nearest the mean, each next one farthest from those before."""
    chosen = [int(np.argmax(rows @ rows.mean(axis=0)))]
    while len(chosen) < min(count, len(rows)):
        chosen.append(int(np.argmin((rows @ rows[chosen].T).max(axis=1))))
    centres = rows[chosen]
    for _ in range(turns):
        near = np.argmax(rows @ centres.T, axis=1)
        centres = unit(np.stack([rows[near == k].mean(axis=0) if (near == k).any() else centres[k] for k in range(len(centres))]))
    return centres


class LanguageModel(NamedTuple):
    weights: np.ndarray
    centres: np.ndarray
    languages: np.ndarray
    nearest: float

    def identify(self, text: Column) -> Column:
        """``struct<lang, score, rejected>`` of a whole text.

        ``score`` is the cosine to the nearest centroid; ``rejected`` tells that hardly any known text is as far away. Null texts
        and those without a letter are ``und``, with score 0.
        """
        model = self

        @F.pandas_udf("lang string, score double, rejected boolean")
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                parts = []
                for i in range(0, len(texts), ROWS):
                    part = [t or "" for t in texts.iloc[i : i + ROWS]]
                    alike = unit(ngram_counts(part) * model.weights) @ model.centres.T
                    best, letters = alike.argmax(axis=1), np.array([any(map(str.isalpha, t)) for t in part])
                    score = np.clip(alike.max(axis=1), 0, 1) * letters
                    parts.append(pd.DataFrame({"lang": np.where(letters, model.languages[best], "und"), "score": score, "rejected": score < model.nearest}))
                yield pd.concat(parts) if parts else pd.DataFrame({"lang": [], "score": [], "rejected": []})

        return run(text)


def fit_languages(labelled: DataFrame, *, centroids: int = 4, most: int = 4000) -> LanguageModel:
    """Learn from ``labelled (doc_id, text, lang)``, of which about ``most`` rows are used; null texts and languages are left out.

    Each language gives an equal share, and 100 rows in any case, or all it has, so that rare ones are known too. With nothing left, every text is ``und``.
    """
    rows = sample_of_each(labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang"), "doc_id", "lang", most)
    sample = rows.toPandas().sort_values(["doc_id", "text"]).reset_index(drop=True)
    sample = sample[[any(map(str.isalpha, t)) for t in sample["text"]]]
    if not len(sample):
        return LanguageModel(np.ones(WIDTH), np.zeros((1, WIDTH)), np.array(["und"], object), 0.0)
    counts = np.concatenate([ngram_counts(sample["text"].iloc[i : i + ROWS].tolist()).astype(np.float32) for i in range(0, len(sample), ROWS)])
    weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1
    vectors = unit(counts * weights.astype(np.float32))
    found = {lang: cluster(vectors[(sample["lang"] == lang).to_numpy()], centroids) for lang in sorted(sample["lang"].unique())}
    centres = np.concatenate(list(found.values()))
    languages = np.repeat(np.array(list(found), object), [len(c) for c in found.values()])
    return LanguageModel(weights, centres, languages, float(np.quantile((vectors @ centres.T).max(axis=1), 0.001)))
