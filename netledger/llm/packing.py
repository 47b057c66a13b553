"""Training sequences packed from tokenised documents, in several context sizes.

Each task packs the documents of its own partition, so nothing is shuffled. Whole windows are cut off long documents; what is
left goes to the tier of its length. From the longest tier down, each piece opens a window of its tier's own size, and shorter
tiers fill the gap; the last piece is cut to fit. Short documents so share short windows, unless they fill a longer one.
"""

from __future__ import annotations

import json
import sys
from array import array
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level BPE cuts a text before merging, with possessive repeats, which the pattern engine runs faster.
PRETOKENS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: Documents' rests held before they are packed.
HELD = 4096
#: Pieces handed on at once, of up to ``context`` tokens each.
HANDED = 1000
END = np.zeros(1, "<u4").tobytes()

SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
          "context long, step_group long")


def encoding(vocabulary: dict[str, int]) -> tiktoken.Encoding:
    """A byte-level BPE vocabulary, without its special tokens: their strings in a text are ordinary text."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that the vocabulary writes as themselves
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(map(byte.__getitem__, token)): i for token, i in vocabulary.items() if set(token) <= byte.keys()}
    return tiktoken.Encoding("bpe", pat_str=PRETOKENS, mergeable_ranks=ranks, special_tokens={})


def as_bytes(ids: list[int]) -> bytes:
    """Little-endian 32-bit values."""
    found = array("I", ids)
    if sys.byteorder == "big":
        found.byteswap()
    return found.tobytes()


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, zip(*rows))], names)


class Packer:
    """Packs the documents of one task; ``first`` makes its sequence numbers its own."""

    def __init__(self, context: int, smallest: int, group: int, first: int):
        self.context, self.group, self.number, self.groups = context, group, first, first
        self.tiers = [context >> i for i in range(context.bit_length()) if context >> i >= smallest]
        self.waiting: dict[int, deque] = {tier: deque() for tier in self.tiers}
        self.tokens = dict.fromkeys(self.tiers, 0)
        self.count, self.done = 0, []

    def put(self, piece: tuple) -> None:
        size = len(piece[2]) // 4
        tier = min(t for t in self.tiers if t >= size)
        self.waiting[tier].append(piece)
        self.tokens[tier] += size
        self.count += 1

    def take(self, room: int) -> tuple:
        """A waiting piece of at most ``room`` tokens: a whole one of the longest tier that fits, or part of a short one."""
        tier = next((t for t in self.tiers if t <= room and self.waiting[t]), None)
        if tier is None:
            tier = next(t for t in reversed(self.tiers) if self.waiting[t])
        doc, start, ids, total = self.waiting[tier].popleft()
        self.tokens[tier] -= len(ids) // 4
        self.count -= 1
        if len(ids) > 4 * room:
            self.put((doc, start + room, ids[4 * room :], total))
        return doc, start, ids[: 4 * room], total

    def add(self, doc: int | None, ids: bytes) -> None:
        total, whole = len(ids) // 4, len(ids) // 4 // self.context * self.context
        for start in range(0, whole, self.context):
            self.done.append((self.context, [(doc, start, ids[4 * start : 4 * (start + self.context)], total)]))
        if whole < total:
            self.put((doc, whole, ids[4 * whole :], total))

    def fill(self, context: int, size: int) -> None:
        """One window of ``context`` tokens, of which ``size`` are taken."""
        pieces = []
        while size:
            pieces.append(self.take(size))
            size -= len(pieces[-1][2]) // 4
        self.done.append((context, pieces))

    def pack(self, last: bool) -> None:
        for context in self.tiers:
            shorter = [t for t in self.tiers if t <= context]
            while self.waiting[context] and sum(self.tokens[t] for t in shorter) >= context:
                self.fill(context, context)
        while last and self.count:  # less than a longest window is left: it fills shorter ones, and one is padded
            tokens = sum(self.tokens.values())
            context = next((t for t in self.tiers if t <= tokens), self.tiers[-1])
            self.fill(context, min(context, tokens))

    def rows(self) -> Iterator[pa.RecordBatch]:
        """The finished sequences; each size, and in it those with few long pieces and those with many short ones, is dealt evenly to groups."""
        groups = -(-len(self.done) // self.group)
        self.done.sort(key=lambda s: (-s[0], -sum(len(p[2]) ** 2 for p in s[1])))
        done, self.done, out = self.done, [], []
        for k, (context, pieces) in enumerate(done):
            turn, at = divmod(k, groups)
            group, offset = self.groups + (groups - 1 - at if turn % 2 else at), 0
            for doc, start, ids, total in pieces:
                out.append((doc, start, len(ids) // 4, ids, total, self.number, offset, context, group))
                offset += len(ids) // 4
            self.number += 1
            if len(out) >= HANDED:
                yield as_batch(out)
                out = []
        self.groups += groups
        if out:
            yield as_batch(out)


def pack(documents: DataFrame, tokenizer: str, *, context: int = 1024, smallest: int = 128, group: int = 64) -> DataFrame:
    """Pieces of ``documents (doc_id, text)`` in sequences of at most ``context`` tokens (a power of two).

    ``tokenizer`` is the local path of a byte-level BPE vocabulary in the JSON format of the ``tokenizers`` library; it is sent
    to the executors. A document's tokens are followed by token 0. One row per piece: ``start`` and ``length`` in its document
    of ``doc_tokens`` tokens, ``ids`` (little-endian 32-bit), ``sequence_id``, ``offset`` there, the sequence's ``context`` to pad
    to, and the ``step_group`` of about ``group`` sequences with a like mix of long and short pieces.

    Each token is in one piece. At most one sequence of a task is padded. Null texts are empty and give one token; ids may be
    null or repeat; other columns are ignored; an empty table gives no rows.
    """
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(shared.value).encode_ordinary
        packer = Packer(context, smallest, group, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc, as_bytes(encode(text.as_py() or "")) + END)
                if packer.count >= HELD or len(packer.done) >= HELD:
                    packer.pack(False)
                    yield from packer.rows()
        packer.pack(True)
        if packer.done:
            yield from packer.rows()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)
