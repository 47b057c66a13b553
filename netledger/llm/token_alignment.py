"""Which tokens of two tokenizers cover the same text, and which pairs of them go together throughout a corpus.

The byte offsets where tokens end are merged along a merge path: binary searches on evenly spaced diagonals cut the two lists
into pieces of equal work, whatever the lengths of texts. Pieces are merged at the same time, and the groups that their borders
cut are joined by counting the common ends before each piece.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netledger.llm.packing import encoding
from netledger.storage import saved

#: Token ends merged in one piece.
PIECE = 128
#: Bytes of text aligned at once, and links listed at once.
BYTES, LINKS = 1 << 20, 1 << 20
#: Pairs whose counts are sent to all tasks; the counts of the others are joined.
BROADCAST_PAIRS = 1 << 20

ALIGNED = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "a array<int>, b array<int>, times array<int>")


class Tokenizers(NamedTuple):
    """A byte-level vocabulary and a SentencePiece model, as they are sent to the executors."""

    vocabulary: dict[str, int]
    pieces: bytes

    @classmethod
    def load(cls, vocabulary: str, pieces: str) -> Tokenizers:
        """From local files: JSON in the format of the ``tokenizers`` library, and a SentencePiece model."""
        with open(vocabulary, encoding="utf-8") as words, open(pieces, "rb") as model:
            return cls(json.load(words)["model"]["vocab"], model.read())


class Side(NamedTuple):
    """One tokenizer in a task: the bytes of each id."""

    tokens: list[bytes]
    sizes: np.ndarray

    @classmethod
    def of(cls, tokens: list[bytes]) -> Side:
        return cls(tokens, np.array([len(t) for t in tokens], np.int64))


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """What each piece stands for: U+2581 is a space and ``<0xHH>`` a byte."""
    byte = re.compile("<0x([0-9A-F]{2})>")
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    return [bytes.fromhex(m[1]) if (m := byte.fullmatch(p)) else p.replace("▁", " ").encode() for p in pieces]


def merge_path(a: np.ndarray, b: np.ndarray, piece: int) -> tuple[np.ndarray, np.ndarray]:
    """How many of the sorted ``a`` and ``b`` come before each piece; equal values of ``a`` come first. The last entry is the end."""
    diagonal = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (searching := low < high).any():
        middle = (low + high) // 2
        taken = a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonal - 1 - middle, 0, len(b) - 1)]
        low = np.where(searching & taken, middle + 1, low)
        high = np.where(searching & ~taken, middle, high)
    return low, diagonal - low


def common_groups(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token of two tokenizations, given where their tokens end. Groups end where tokens of both do."""
    first_a, first_b = merge_path(a, b, piece)
    i, j, closed = first_a[:-1].copy(), first_b[:-1].copy(), np.zeros(len(first_a) - 1, np.int64)
    group_a, group_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    more_a, more_b = np.append(a, np.iinfo(np.int64).max), np.append(b, np.iinfo(np.int64).max)
    for _ in range(piece):  # every piece takes one end a turn
        open_pieces = np.flatnonzero(i + j < first_a[1:] + first_b[1:])
        x, y = i[open_pieces], j[open_pieces]
        from_a = more_a[x] <= more_b[y]
        group_a[x[from_a]] = closed[open_pieces[from_a]]
        y, at = y[~from_a], open_pieces[~from_a]
        group_b[y] = closed[at]
        closed[at] += (x[~from_a] > 0) & (more_a[x[~from_a] - 1] == more_b[y])  # the equal end may lie in the piece before
        i[open_pieces] += from_a
        j[open_pieces] += ~from_a
    before = np.cumsum(closed) - closed
    return group_a + np.repeat(before, np.diff(first_a)), group_b + np.repeat(before, np.diff(first_b))


def linked_pairs(doc: np.ndarray, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, widths: tuple[int, int]) -> tuple[np.ndarray, ...]:
    """Document, both ids and number of the links: every token of ``a`` with every one of ``b`` in its group."""
    sizes = np.bincount(group_b)
    first = (np.cumsum(sizes) - sizes)[group_a]
    times = sizes[group_a]
    total = np.concatenate([[0], np.cumsum(times)])
    keys, counts, i = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
    while i < len(a):
        k = max(i + 1, int(np.searchsorted(total, total[i] + LINKS, "right")) - 1)
        left = np.repeat(np.arange(i, k), times[i:k])
        right = np.arange(len(left)) + np.repeat(first[i:k] - (total[i:k] - total[i]), times[i:k])
        new, number = np.unique((doc[left] * widths[0] + a[left]) * widths[1] + b[right], return_counts=True)
        keys, back = np.unique(np.concatenate([keys, new]), return_inverse=True)
        counts = np.bincount(back, np.concatenate([counts, number]), len(keys)).astype(np.int64)
        i = k
    return keys // (widths[0] * widths[1]), keys // widths[1] % widths[0], keys % widths[1], counts


def align(documents: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """How the tokens of both tokenizers cover each text of ``documents (doc_id, text)``, to which a space is put in front.

    Returns ``row`` (its own for each row), ``doc_id``, ``n_a`` and ``n_b`` tokens, ``n_groups`` between common ends, ``n_links``
    (pairs of tokens that share a group), ``groups`` (the ids, as in ``a1,a2|b1;a3|b2,b3``), and the distinct linked ids ``a`` and
    ``b``, linked so many ``times``. Special tokens in texts are plain text. Texts that are null or empty, or that a tokenizer
    changes, have no tokens. Ids may be null or repeat; other columns are ignored; an empty table gives no rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tuple(tokenizers))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model = shared.value
        encoder, pieces = encoding(vocabulary), sentencepiece.SentencePieceProcessor(model_proto=model)
        sides = Side.of([encoder.decode_single_token_bytes(i) for i in range(encoder.n_vocab)]), Side.of(piece_bytes(pieces))
        # Each token as text with what may follow it: another of its side, the other side, or the next group.
        shown = [np.array([f"{i}{mark}" for i in range(len(side.tokens)) for mark in marks], object) for side, marks in zip(sides, (",|", ",;"))]
        for batch in batches:
            rows, texts = batch.select([0, 1]), batch.column(2)
            sizes = np.array([len(t.as_py() or "") for t in texts], np.int64)
            start = 0
            while start < len(sizes):
                end = max(start + 1, start + int(np.searchsorted(np.cumsum(sizes[start:]), BYTES, "right")))
                yield aligned(rows.slice(start, end - start), texts.slice(start, end - start).to_pylist(), encoder, pieces, sides, shown)
                start = end

    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, ALIGNED)


def aligned(rows: pa.RecordBatch, texts: list, encoder, pieces, sides, shown) -> pa.RecordBatch:
    texts = [t or "" for t in texts]
    found = [[encoder.encode_ordinary(" " + t) if t else [] for t in texts], pieces.encode(texts, num_threads=1)]
    for k, text in enumerate(texts):
        whole = b" " + text.encode()
        if not text or any(b"".join(map(side.tokens.__getitem__, ids[k])) != whole for side, ids in zip(sides, found)):
            found[0][k] = found[1][k] = []
    counts = [np.array(list(map(len, side)), np.int64) for side in found]
    a, b = (np.fromiter((i for ids in side for i in ids), np.int64, int(n.sum())) for side, n in zip(found, counts))
    doc_a, doc_b = (np.repeat(np.arange(len(texts)), n) for n in counts)
    if len(a):
        group_a, group_b = common_groups(np.cumsum(sides[0].sizes[a]), np.cumsum(sides[1].sizes[b]))
    else:
        group_a = group_b = np.zeros(0, np.int64)
    in_a, in_b = np.bincount(group_a), np.bincount(group_b)
    owner = doc_a[np.flatnonzero(np.diff(group_a, prepend=-1))]
    groups = np.bincount(owner, minlength=len(texts))
    links = np.bincount(owner, in_a * in_b, len(texts)).astype(np.int64)
    # A group's tokens stand together, those of the first side before those of the second.
    words = np.empty(len(a) + len(b), object)
    last_a, last_b = (np.diff(g, append=-1) != 0 for g in (group_a, group_b))
    words[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[group_a]] = shown[0][2 * a + last_a]
    words[np.arange(len(b)) + np.cumsum(in_a)[group_b]] = shown[1][2 * b + last_b]
    cuts, words = np.concatenate([[0], np.cumsum(counts[0] + counts[1])]).tolist(), words.tolist()
    text = ["".join(words[x:y])[:-1] for x, y in zip(cuts, cuts[1:])]
    doc, *pairs = linked_pairs(doc_a, a, b, group_a, group_b, (len(sides[0].tokens), len(sides[1].tokens)))
    offsets = pa.array(np.searchsorted(doc, np.arange(len(texts) + 1)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(p.astype(np.int32))) for p in pairs]
    return pa.RecordBatch.from_arrays([*rows.columns, *(pa.array(x) for x in (*counts, groups, links)), pa.array(text, pa.string()), *lists],
                                      [f.split()[0] for f in ALIGNED.split(", ")])


def linked_documents(links: DataFrame) -> DataFrame:
    """In how many documents each pair of ids is linked: ``a, b, documents``."""
    return links.select(F.inline(F.arrays_zip("a", "b"))).groupBy("a", "b").agg(F.count("*").alias("documents"))


def _most_linked(pairs: DataFrame, most: int) -> pd.DataFrame:
    """The pairs from some number of documents on, ``most`` at most."""
    size = F.floor(F.log2("documents")).cast("int")
    sizes = sorted(pairs.groupBy(size.alias("size")).count().collect(), reverse=True)
    least = min((s for i, (s, _) in enumerate(sizes) if sum(n for _, n in sizes[: i + 1]) <= most), default=64)
    return pairs.where(size >= least).toPandas()


def with_support(links: DataFrame, *, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """``links`` (as from ``align``, stored) with what the whole corpus says of each document's links.

    Adds ``count_sum``, the links' document counts in total, and ``n_best``, the links whose count no other partner of their first
    id exceeds. Counts of the most frequent pairs reach all tasks as one table of bounded size; rare pairs are joined.
    """
    pairs = saved(linked_documents(links))
    best = pairs.groupBy("a").agg(F.max("documents").alias("best"))
    known = _most_linked(pairs, broadcast_pairs).sort_values(["a", "b"])
    tops = best.toPandas()  # one row for each id of a vocabulary
    keys, top = known["a"].to_numpy(np.int64) << 32 | known["b"].to_numpy(np.int64), np.zeros(int(tops["a"].max() if len(tops) else 0) + 1, np.int64)
    top[tops["a"]] = tops["best"]
    shared = links.sparkSession.sparkContext.broadcast((keys, known["documents"].to_numpy(np.int64), top))
    kept = [c for c in links.columns if c not in ("a", "b", "times")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, documents, top = shared.value
        for batch in batches:
            lists = [batch.column(len(kept) + k) for k in range(3)]
            a, b, times = (x.flatten().to_numpy().astype(np.int64) for x in lists)
            doc = np.repeat(np.arange(batch.num_rows), lists[0].value_lengths().to_numpy())
            key = a << 32 | b
            at = np.minimum(np.searchsorted(keys, key), max(len(keys) - 1, 0))
            hit = keys[at] == key if len(keys) else np.zeros(len(key), bool)
            count = np.where(hit, documents[at] if len(keys) else 0, 0)
            sums = [np.bincount(doc, times * value, batch.num_rows).astype(np.int64) for value in (count, hit & (count == top[a]))]
            offsets = pa.array(np.concatenate([[0], np.cumsum(np.bincount(doc[~hit], minlength=batch.num_rows))]).astype(np.int32))
            rest = [pa.ListArray.from_arrays(offsets, pa.array(x[~hit].astype(np.int32))) for x in (a, b, times)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *map(pa.array, sums), *rest], [*kept, "count_sum", "n_best", "a", "b", "times"])

    schema = ", ".join(f"`{c}` {links.schema[c].dataType.simpleString()}" for c in kept)
    found = saved(links.select(*kept, "a", "b", "times").mapInArrow(run, f"{schema}, count_sum long, n_best long, a array<int>, b array<int>, times array<int>"))
    rare = found.where(F.size("a") > 0).select("row", F.inline(F.arrays_zip("a", "b", "times"))).join(pairs, ["a", "b"]).join(F.broadcast(best), "a")
    rare = rare.groupBy("row").agg(F.sum(F.col("documents") * F.col("times")).alias("more"), F.sum(F.when(F.col("documents") == F.col("best"), F.col("times")).otherwise(0)).alias("better"))
    total = lambda x, y: (F.col(x) + F.coalesce(y, F.lit(0))).alias(x)
    return found.join(rare, "row", "left").select(*kept, total("count_sum", "more"), total("n_best", "better"))
