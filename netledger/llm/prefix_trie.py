"""The trie of conversation beginnings, to see what training or serving can share.

A digest stands for each beginning of each conversation. A count-min sketch of all digests never counts too few, so one that it
counts once belongs to one conversation, and its node is written on the spot. Only the others are shuffled and counted exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netledger.storage import saved

#: The node of the beginning without turns.
ROOT = hashlib.md5(b"").digest()
#: Rows of the sketch; its width follows the number of beginnings between these bounds, one byte a cell.
ROWS, NARROWEST, WIDEST = 3, 1 << 12, 1 << 24
#: Cells that are added up at once, and tasks that count.
PART, TASKS = 1 << 16, 64
NOTHING = hashlib.sha256(b"").hexdigest()

Batches = Iterator[pa.RecordBatch]


def _chained(batches: Batches) -> Batches:
    """Of ``(conv_id, depth, length, words, turn)`` in order, each beginning's node and its parent."""
    node = ROOT
    for batch in batches:
        nodes, parents = [], []
        for depth, turn in zip(batch.column(1).to_pylist(), batch.column(4).to_pylist()):
            parents.append(ROOT if depth == 1 else node)
            node = hashlib.md5(parents[-1] + turn).digest()
            nodes.append(node)
        yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(nodes, pa.binary()), pa.array(parents, pa.binary())],
                                         ["conv_id", "depth", "length", "words", "node", "parent"])


def cells(nodes: list[bytes], width: int) -> np.ndarray:
    """Where each node is counted, in every row of the sketch laid end to end."""
    x, y = np.frombuffer(b"".join(nodes), "<u8").reshape(-1, 2).T
    return np.stack([(x + np.uint64(r) * (y | np.uint64(1))) % np.uint64(width) + np.uint64(r * width) for r in range(ROWS)]).astype(np.int64)


def _sketch(prefixes: DataFrame) -> np.ndarray:
    """How often each cell is hit, where 2 stands for more as well."""
    width = NARROWEST
    while width < min(4 * prefixes.count(), WIDEST):
        width *= 2

    def counted(batches: Batches) -> Batches:
        counts = np.zeros(ROWS * width, np.uint8)
        for batch in batches:
            if batch.num_rows:
                hit, times = np.unique(cells(batch.column(0).to_pylist(), width), return_counts=True)
                counts[hit] = np.minimum(counts[hit] + np.minimum(times, 2), 2)
        for at in range(0, len(counts), PART):
            if counts[at : at + PART].any():
                yield pa.RecordBatch.from_arrays([pa.array([at]), pa.array([counts[at : at + PART].tobytes()])], ["at", "counts"])

    def added(parts: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(PART, np.int64)
        for part in parts["counts"]:
            total[: len(part)] += np.frombuffer(part, np.uint8)
        return pd.DataFrame({"at": parts["at"][:1], "counts": [np.minimum(total, 2).astype(np.uint8).tobytes()]})

    parts = prefixes.select("node").coalesce(TASKS).mapInArrow(counted, "at long, counts binary")
    sketch = np.zeros(max(ROWS * width, PART), np.uint8)
    for at, part in parts.groupBy("at").applyInPandas(added, "at long, counts binary").collect():
        sketch[at : at + PART] = np.frombuffer(part, np.uint8)[: len(sketch) - at]
    return sketch[: ROWS * width]


def _digests_of_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's ``conv_id`` list. Ranges of a long list are written as text apart; only hashing runs through it."""

    def written(batches: Batches) -> Batches:
        for batch in batches:
            nodes, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            cuts = [i for i in range(len(ids)) if not i or nodes[i] != nodes[i - 1]]
            runs = [ids[a:b] for a, b in zip(cuts, [*cuts[1:], len(ids)])]
            yield pa.RecordBatch.from_arrays([pa.array([nodes[i] for i in cuts], pa.binary()), pa.array([r[0] for r in runs], pa.int64()),
                                              pa.array([",".join(map(str, r)) for r in runs], pa.string())], ["node", "first", "ids"])

    def hashed(batches: Batches) -> Batches:
        node, digest = None, None
        for batch in batches:
            done = []
            for new, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if new == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = new, hashlib.sha256(ids.encode())
            yield rows(done)
        yield rows([(node, digest.hexdigest())] if node is not None else [])

    def rows(done: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["node", "ends_sha256"])

    ranges = ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    texts = ranges.mapInArrow(written, "node binary, first long, ids string")
    return texts.repartition("node").sortWithinPartitions("node", "first").mapInArrow(hashed, "node binary, ends_sha256 string")


def _alone(prefixes: DataFrame) -> DataFrame:
    """``prefixes`` and whether the sketch proves that a node, and its parent, belong to one conversation only."""
    sketch = _sketch(prefixes)
    shared = prefixes.sparkSession.sparkContext.broadcast(sketch)
    width = len(sketch) // ROWS

    @F.pandas_udf("boolean")
    def once(nodes: pd.Series) -> pd.Series:
        return pd.Series((shared.value[cells(nodes.tolist(), width)] == 1).any(axis=0) if len(nodes) else [], index=nodes.index, dtype=bool)

    # The root isn't counted.
    return prefixes.withColumn("alone", once("node")).withColumn("below_alone", once("parent") & (F.col("depth") > 1))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns (conv_id, turn, role, text)``.

    A node is a sequence of roles and texts, from the root, which has none; its members are the conversations that begin so.
    Returns ``conv_id`` (its smallest member), ``depth`` (turns), ``parent_conv_id`` (null at the root), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (nodes without children in its subtree, itself included), ``saved_tokens`` (words that need not be
    repeated if each node of the subtree is stored once) and ``ends_sha256`` (digest of the members that end here, as sorted
    decimal ids with commas between).

    Turns count in the order of ``turn``, null first. Null roles and texts are empty, repeated rows are repeated turns, and rows
    without ``conv_id`` are left out. ``conversations (conv_id)`` may name conversations without turns. Without any conversation
    there is no node. Ids are integers; other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"), digest.alias("digest"))
    whole = Window.partitionBy("conv_id")
    rows = rows.select("conv_id", F.row_number().over(whole.orderBy(F.asc_nulls_first("turn"), "digest")).alias("depth"),
                       F.count("*").over(whole).alias("length"), "words", "digest")
    prefixes = saved(rows.repartition("conv_id").sortWithinPartitions("conv_id", "depth").mapInArrow(
        _chained, "conv_id long, depth int, length long, words long, node binary, parent binary"))
    known = saved(_alone(prefixes))

    ids = prefixes.where("depth = 1").select("conv_id", F.lit(False).alias("ends"))
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.lit(True)))
        ids = ids.groupBy("conv_id").agg(F.min("ends").alias("ends"))
    roots = ids.select("conv_id", F.lit(0).alias("depth"), "ends", F.lit(0).cast("long").alias("words"), F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"))
    ends = F.col("depth") == F.col("length")
    open_rows = roots.union(known.where("NOT alone").select("conv_id", "depth", ends, "words", "node", "parent"))

    nodes = open_rows.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"),
                                          F.max("words").alias("words"), F.min("parent").alias("parent"))
    nodes = saved(nodes)
    first_alone = known.where("alone AND NOT below_alone")
    children = nodes.select("parent").union(first_alone.select("parent")).where("parent IS NOT NULL").groupBy("parent").agg(F.count("*").alias("n_children"))
    nodes = saved(nodes.join(children.withColumnRenamed("parent", "node"), "node", "left").fillna(0, ["n_children"]))

    # A node's own figures go to its smallest member, so a sum over members, from their ends up, counts each node below once.
    own = nodes.select("conv_id", "depth", F.lit(None).cast("binary").alias("node"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"), (F.col("n_children") == 0).cast("long").alias("leaf"))
    tails = known.where(F.col("alone") & ends).select("conv_id", "depth", F.lit(None).cast("binary"), F.lit(0).cast("long"), F.lit(1).cast("long"))
    members = open_rows.select("conv_id", "depth", "node", F.lit(0).cast("long"), F.lit(0).cast("long"))
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    below = own.union(tails).union(members).select("node", F.sum("saved").over(upwards).alias("saved"), F.sum("leaf").over(upwards).alias("leaf"))
    below = below.where("node IS NOT NULL").groupBy("node").agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    figures = ["n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    exact = nodes.join(below, "node").join(_digests_of_ends(open_rows.where("ends")), "node", "left").fillna(NOTHING, ["ends_sha256"])

    def single(rows: DataFrame, *more: Column | str) -> DataFrame:
        one = F.lit(1).cast("long")
        return rows.select("conv_id", "depth", *more, one.alias("n_convs"), F.when(ends, 0).otherwise(1).cast("long").alias("n_children"), one.alias("n_leaves"),
                           F.lit(0).cast("long").alias("saved_tokens"), F.when(ends, F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(NOTHING).alias("ends_sha256"))

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    joined = exact.select("conv_id", "depth", "parent", *figures).union(single(first_alone, "parent")).join(parents, "parent", "left")
    # The parent of a node that isn't proven single may be: then it has the same only member.
    parent = F.when(F.col("parent").isNotNull(), F.coalesce("parent_conv_id", "conv_id"))
    joined = joined.select("conv_id", "depth", parent.alias("parent_conv_id"), *figures)
    local = single(known.where("alone AND below_alone"), F.col("conv_id").alias("parent_conv_id"))
    return joined.union(local).withColumn("depth", F.col("depth").cast("long"))
