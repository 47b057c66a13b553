"""Bounded samples to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows, chosen by a hash of ``key``, so that the same rows come again; all rows if there are fewer."""
    count = rows.count()
    return rows if count <= most else rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < int((1 << 30) * most / count))


#: Rows of each label that a sample may hold in any case.
LEAST = 100


def sample_of_each(rows: DataFrame, key: str, label: str, most: int, shares: dict | None = None) -> DataFrame:
    """About ``most`` rows, dealt to the values of ``label`` by ``shares`` or equally, so that rare ones don't vanish.

    A value's share is at least ``LEAST`` rows; of a value with fewer rows than its share, all are taken. ``weight`` tells how
    many rows each stands for. The same rows come again, as they are chosen by a hash of ``key``. Labels aren't null.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    weights = {value: max(1.0, count / max(most * (shares or {}).get(value, 1 / len(counts)), LEAST)) for value, count in counts.items()}
    if max(weights.values(), default=1.0) == 1:
        return rows.withColumn("weight", F.lit(1.0))
    weight = F.element_at(F.create_map(*(F.lit(x) for pair in weights.items() for x in pair)), F.col(label))
    return rows.withColumn("weight", weight).where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < F.lit(1 << 30) / F.col("weight"))


def chosen_texts(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """``documents (doc_id, text)`` with a text that ``chosen (doc_id, ...)`` names. It is a bounded sample, so it is sent to the texts."""
    return documents.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
