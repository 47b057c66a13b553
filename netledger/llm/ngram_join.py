"""Groups of near-duplicate documents: an exact Jaccard join on word shingles with a token-group matrix.

Documents with equal shingle sets form one class, and only classes are compared. Each set is cut into so many parts that
two sets within the threshold must agree on one of them. Each document is a row of a bit matrix over its tokens, as wide as its
set needs. Documents that agree on a part are dealt to groups of similar rows, and each is compared with its group's first one by
the texts, exactly. Where this leaves several components, groups are the unions of their rows: a document opens a group only if
the union leaves it enough overlap. Documents that the matrix still leaves possible there are brought together with their texts,
and only links that join components are returned, fewer than documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netledger.llm.batches import whole_keys
from netledger.operators.components import components
from netledger.llm.shingles import BASE, mix, shingle_sets
from netledger.storage import saved

#: Bits for each token in a document's row of the bit matrix, at least, and 64-bit words in the narrowest row.
BITS, NARROWEST = 2, 16
#: Documents in a group of the matrix, and how many of one part are compared with each other at once.
GROUP, FEW = 32, 8
#: Words of the bit matrix compared at once.
COMPARED = 1 << 20
#: Members of one part compared in one task, and shingles of texts that are; more are compared block by block.
BLOCK, SHINGLES = 2048, 1 << 19

#: Ids that are sent to all tasks, 8 bytes each; more are joined by a shuffle.
SENT = 1 << 20

Batches = Iterator[pa.RecordBatch]


def few(ids: DataFrame) -> DataFrame:
    """Stored ids, to be broadcast if they are as few as ``SENT``."""
    return F.broadcast(ids) if ids.count() <= SENT else ids


def size_bands(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Set sizes at which bands begin, and how many tokens two similar sets of a band and the next may differ in.

    Similar sets lie in one band or in neighbouring ones.
    """
    begins = [1]
    while begins[-1] < 1 << 40 and percent < 100:
        begins.append(max(begins[-1] + 1, -(-begins[-1] * 100 // percent)))
    begins = np.array(begins if percent < 100 else [1, 1 << 40, 1 << 41], np.int64)
    return begins, (100 - percent) * (begins[1:-1] + begins[2:] - 2) // (100 + percent)


def part_marks(tokens: np.ndarray, offsets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each non-empty part of each set, end to end, and the number of each set.

    With more parts than two sets may have differing tokens, some part is equal. There are spare parts, so that an equal
    part is not merely empty; a set with more empty parts than that marks these too.
    """
    begins, differ = size_bands(percent)
    sizes = np.diff(offsets)
    marks, counts = [], []
    for lower in (0, 1):
        band = np.searchsorted(begins, sizes, "right") - 1 - lower
        most = np.where((band >= 0) & (sizes > 0), differ[np.clip(band, 0, len(differ) - 1)], 0)
        spare = 1 + most // 10
        parts = np.where(most > 0, most + 1 + spare, 0)
        first = np.cumsum(parts) - parts
        used = np.repeat(parts > 0, sizes)
        owner = np.repeat(np.arange(len(sizes)), sizes)[used]
        salt = mix(band.astype(np.uint64) + BASE)
        at = mix(tokens[used] ^ salt[owner]) % np.maximum(parts, 1).astype(np.uint64)[owner]
        at = at.astype(np.int64) + first[owner]
        sums, full = np.zeros(parts.sum(), np.uint64), np.zeros(parts.sum(), bool)
        np.add.at(sums, at, mix(tokens[used] + BASE))
        full[at] = True
        owner = np.repeat(np.arange(len(sizes)), parts)
        number = (np.arange(len(owner)) - first[owner]).astype(np.uint64)
        empty = np.bincount(owner[~full], minlength=len(sizes))
        keep = full | (empty > spare)[owner]
        marks.append(mix(sums + mix(number ^ salt[owner]))[keep])
        counts.append(owner[keep])
    owner = np.concatenate(counts)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(marks)[order], np.bincount(owner, minlength=len(sizes))


def bit_rows(tokens: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of sets in the bit matrix, end to end, and their offsets, in 64-bit words. A row's width is a power of two."""
    sizes = np.diff(offsets)
    need = np.maximum(BITS * sizes, 64 * NARROWEST) // 64
    widths = 1 << np.ceil(np.log2(need + 1)).astype(np.int64)
    first = np.concatenate([[0], np.cumsum(widths)])
    at = tokens & np.repeat(64 * widths - 1, sizes).astype(np.uint64)
    bits = np.zeros(first[-1], np.uint64)
    np.bitwise_or.at(bits, np.repeat(first[:-1], sizes) + (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63)))
    return bits, first


def folded(column: pa.ChunkedArray, rows: np.ndarray, width: int) -> np.ndarray:
    """Rows of the bit matrix, all made as narrow as ``width`` words: a bit is set if any that falls on it is."""
    column = column.combine_chunks()
    first = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, 4 * column.offset).astype(np.int64) // 8
    data, out = np.frombuffer(column.buffers()[2], np.uint64, int(first[-1])), np.zeros((len(rows), width), np.uint64)
    widths = np.diff(first)[rows]
    for wide in np.unique(widths):
        same = np.flatnonzero(widths == wide)
        bits = data[first[rows[same], None] + np.arange(wide)]
        out[same] = np.bitwise_or.reduce(bits.reshape(len(same), -1, width), axis=1)
    return out


def _sketches(words: int, percent: int) -> Callable[[Batches], Batches]:
    """Per document: its set's size, a 128-bit digest, its row in the bit matrix and its parts' marks."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                tokens, offsets = shingle_sets(part.column(1), words)
                sizes = np.diff(offsets)
                bits, first = bit_rows(tokens, offsets)
                digest = [np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens + np.uint64(k)))])[offsets])
                          for k in (1, 2)]
                marks, counts = part_marks(tokens, offsets, percent)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(sizes), *(pa.array(d.view(np.int64)) for d in digest),
                    pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer((8 * first).astype(np.int32)), pa.py_buffer(bits)]),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)),
                                             pa.array(marks.view(np.int64)))],
                    ["id", "n", "d1", "d2", "bits", "marks"])

    return run


def joining(label: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Of the pairs ``(x, y)`` of rows, as few as join the same labels. ``label``, a row number for each row, is brought up to date."""
    found = [np.zeros((2, 0), np.int64)]
    while (apart := label[x] != label[y]).any():
        x, y = x[apart], y[apart]
        high, at = np.unique(np.maximum(label[x], label[y]), return_index=True)
        found.append(np.stack([x[at], y[at]]))
        up = np.arange(len(label))
        up[high] = np.minimum(label[x], label[y])[at]
        while (up[up] != up).any():
            up = up[up]
        label[:] = up[label]
    return np.concatenate(found, axis=1)


def _similar_rows(percent: int, opened: bool) -> Callable[[Batches], Batches]:
    """Pairs of documents of one part, not yet in one component, that the bit matrix leaves possible.

    At first, documents of common parts are dealt to groups, each with the smallest one that isn't in a group yet, and only pairs
    with that one are returned. With ``opened``, groups are opened, and as few pairs returned as connect all that are possible.
    """

    def possible(n, bits, root, x, y):
        step = max(1, COMPARED // bits.shape[1])
        y = np.broadcast_to(y, x.shape)
        apart = [np.bitwise_count(bits[x[i : i + step]] ^ bits[y[i : i + step]]).sum(axis=1, dtype=np.int64) for i in range(0, len(x), step)]
        return (root[x] != root[y]) & (np.concatenate([np.zeros(0, np.int64), *apart]) * (100 + percent) <= (100 - percent) * (n[x] + n[y]))

    def dealt(n, bits, root, rows):
        while len(rows) > 1:
            near = possible(n, bits, root, rows[1:], rows[0])
            yield np.stack([rows[1:][near], np.full(near.sum(), rows[0])])
            rows = rows[1:][~near]

    def all_pairs(n, bits, root, rows):
        rows, first = rows[np.argsort(n[rows], kind="stable")], rows[0]
        label = np.arange(len(rows))
        for g in range(0, len(rows), GROUP):
            group, rest = rows[g : g + GROUP], rows[g:]
            missing = np.bitwise_count(bits[rest] & ~np.bitwise_or.reduce(bits[group])).sum(axis=-1, dtype=np.int64)
            overlap = (n[rest] - missing) * (100 + percent) >= percent * (n[rest] + n[group[0]])
            x, y = (grid.ravel() for grid in np.meshgrid(rest[overlap], group, indexing="ij"))
            keep = possible(n, bits, root, x, y)
            yield first + joining(label, x[keep] - first, y[keep] - first) if opened else np.stack([x[keep], y[keep]])

    def run(batches: Batches) -> Batches:
        for table in whole_keys(batches, 3):
            node, root, n = (table.column(c).to_numpy() for c in ("id", "root", "n"))
            keys = np.stack([table.column(i).to_numpy() for i in range(3)])
            first = np.flatnonzero(np.concatenate([[True], np.any(keys[:, 1:] != keys[:, :-1], axis=0)]))
            sizes = np.diff(np.append(first, len(node)))
            widths = np.minimum.reduceat(pc.binary_length(table.column("bits")).to_numpy() // 8, first)
            found = [np.zeros((2, 0), np.int64)]
            for width in np.unique(widths):
                chosen = widths == width
                rows = np.flatnonzero(np.repeat(chosen, sizes))
                bits, pair = folded(table.column("bits"), rows, int(width)), sizes[chosen] == 2
                begins = np.cumsum(sizes[chosen]) - sizes[chosen]
                of = n[rows], bits, root[rows]
                x = begins[pair]  # most parts are shared by two documents
                found.append(rows[np.stack([x, x + 1])[:, possible(*of, x, x + 1)]])
                for begin, size in zip(begins[~pair].tolist(), sizes[chosen][~pair].tolist()):
                    found += [rows[p] for p in (all_pairs if opened or size <= FEW else dealt)(*of, np.arange(begin, begin + size))]
            pairs = np.unique(np.sort(node[np.concatenate(found, axis=1)], axis=0), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    return run


def _links(words: int, percent: int) -> Callable[[Batches], Batches]:
    """Of ``(a, b, text, text)``, the pairs whose shingle sets are similar."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                (x, ox), (y, oy) = (shingle_sets(part.column(i), words) for i in (2, 3))
                both = np.array([len(np.intersect1d(x[ox[i]:ox[i + 1]], y[oy[i]:oy[i + 1]], assume_unique=True))
                                 for i in range(part.num_rows)])
                keep = 100 * both >= percent * (np.diff(ox) + np.diff(oy) - both)
                yield part.select([0, 1]).filter(pa.array(keep))

    return run


def _joining_links(words: int, percent: int) -> Callable[[Batches], Batches]:
    """Of the documents of each group, or of two of its blocks, links that join their components, by their shingle sets."""

    def links(tokens, offsets, root, left, right):
        """Rows of ``left`` are compared with all of ``right`` at once, until there is one component."""
        label, sizes = np.unique(root, return_inverse=True)[1], np.diff(offsets)
        values, at = np.unique(tokens, return_inverse=True)
        theirs, begins = at[np.repeat(right, sizes)], np.cumsum(sizes[right]) - sizes[right]
        right = np.flatnonzero(right)
        for x in np.flatnonzero(left):
            if (label == label[0]).all():
                return
            has = np.zeros(len(values), bool)
            has[at[offsets[x] : offsets[x + 1]]] = True
            both = np.add.reduceat(has[theirs], begins, dtype=np.int64)
            y = right[(100 * both >= percent * (sizes[right] + sizes[x] - both)) & (label[right] != label[x])]
            met, one = np.unique(label[y], return_index=True)
            yield np.stack([np.full(len(one), x), y[one]])
            label[np.isin(label, met)] = label[x]

    def run(batches: Batches) -> Batches:
        for table in whole_keys(batches, 3):
            node, root, own, i, j = (table.column(c).to_numpy() for c in ("id", "root", "own", "i", "j"))
            keys = np.stack([table.column("group").to_numpy(), i, j])
            first = np.flatnonzero(np.concatenate([[True], np.any(keys[:, 1:] != keys[:, :-1], axis=0)]))
            found = [np.zeros((2, 0), np.int64)]
            for begin, end in zip(first.tolist(), [*first[1:].tolist(), len(node)]):
                rows = slice(begin, end)
                left, right = own[rows] == i[begin], own[rows] == j[begin]
                if left.any() and right.any():
                    sets = shingle_sets(table.column("text")[rows], words)
                    found += [begin + pairs for pairs in links(*sets, root[rows], left, right)]
            pairs = node[np.concatenate(found, axis=1)]
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    return run


def near_duplicates(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """Each document with its number of shingles and its component of similar documents.

    Words are runs of anything but white space, A-Z lower-cased; a set holds the distinct runs of ``words`` words, or a
    shorter text as one run. Two documents are linked if their sets' intersection is at least ``percent`` of the union.

    Returns one row per input row: ``id_column``, ``n_shingles`` and ``component_id``, the smallest id that links lead to,
    or the own one. Null and blank texts have no shingles and no links; rows without an id get a null component. Ids are
    integers; rows that repeat an id must repeat its text. Other columns are ignored.
    """
    docs = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sets = saved(docs.mapInArrow(_sketches(words, percent),
                                 "id long, n long, d1 long, d2 long, bits binary, marks array<long>"))
    key = ["n", "d1", "d2"]
    classes = saved(sets.where("n > 0 AND id IS NOT NULL").groupBy(key).agg(F.min("id").alias("class")))
    rows = sets.join(few(classes.select(F.col("class").alias("id"))), "id", "left_semi").select("id", "n", "bits", "marks")
    # Spilled to disk where a part is common, and not gathered. Parts of the same documents count as one.
    whole = Window.partitionBy("mark")
    shared = rows.select(F.explode("marks").alias("mark"), "id").withColumns(
        {"members": F.count("*").over(whole), "who": F.bit_xor(F.xxhash64("id")).over(whole)}).where("members > 1")
    shared = saved(shared.select(F.xxhash64("who", "members").alias("mark"), "id", "members").distinct())
    ids = saved(shared.select("id").distinct())
    known = saved(rows.select("id", "n", "bits").join(few(ids), "id", "left_semi").dropDuplicates(["id"]))

    def linked(pairs: DataFrame) -> DataFrame:
        """The similar ones among stored pairs, by their texts."""
        ids = saved(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
        texts = saved(docs.join(few(ids), "id", "left_semi").dropDuplicates(["id"]))
        x = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
        y = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
        pairs = pairs.join(x, "a").join(y, "b").select("a", "b", "text_a", "text_b")
        return saved(pairs.mapInArrow(_links(words, percent), "a long, b long"))

    def joined(possible: DataFrame, roots: DataFrame) -> DataFrame:
        """Links between the components ``roots`` of documents that stored pairs connect."""
        groups = components(possible)
        groups = groups.union(groups.select("root", "root").distinct()).toDF("id", "group")
        groups = groups.join(known.select("id", "n"), "id").join(roots.withColumnRenamed("node", "id"), "id", "left")
        whole = Window.partitionBy("group")
        blocks = F.ceil(F.sum("n").over(whole) / SHINGLES).cast("int")
        groups = saved(groups.select("id", "group", F.coalesce("root", "id").alias("root"), blocks.alias("blocks")))
        own = F.pmod(F.xxhash64("id"), "blocks").cast("int")
        texts = docs.join(few(groups.select("id")), "id", "left_semi").dropDuplicates(["id"]).join(groups, "id").withColumn("own", own)
        texts = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        key = {"group": F.col("group"), "i": F.least("own", "other"), "j": F.greatest("own", "other")}
        rows = texts.select(*(c.alias(k) for k, c in key.items()), "own", "id", "root", "text")
        rows = rows.repartition(*key).sortWithinPartitions(*key, "id")
        return saved(rows.mapInArrow(_joining_links(words, percent), "a long, b long"))

    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    members = shared.join(known, "id").withColumn("own", F.pmod(F.xxhash64("id"), blocks).cast("int"))
    row = ["mark", "i", "j", "id", "root", "n", "bits"]

    def similar_rows(rows: DataFrame, opened: bool) -> DataFrame:
        rows = rows.select(row).repartition("mark", "i", "j").sortWithinPartitions("mark", "i", "j", "id")
        return rows.mapInArrow(_similar_rows(percent, opened), "a long, b long").distinct()

    tried = saved(similar_rows(members.withColumns({"i": F.col("own"), "j": F.col("own"), "root": F.col("id")}), False))
    links = linked(tried)
    roots = components(links)

    # All pairs of a rare part are known by now.
    rooted = members.where(F.col("members") > FEW).join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    open_marks = rooted.groupBy("mark").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    rooted = rooted.join(open_marks.select("mark"), "mark", "left_semi").withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    possible = saved(similar_rows(rooted.withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")}), True))
    if not possible.isEmpty():
        roots = components(links.union(joined(possible, roots)))

    classes = (classes.join(roots.withColumnRenamed("node", "class"), "class", "left")
               .select(*key, F.coalesce("root", "class").alias("root")))
    out = sets.select("id", *key).join(classes, key, "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("root", "id"))
    return out.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), component.alias("component_id"))
