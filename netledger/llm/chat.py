"""Conversations as training text, assembled column by column into one Arrow buffer.

Each turn becomes ``<|im_start|>role\\ntext<|im_end|>\\n``. In roles and texts every ``<|`` gets a backslash inside, one more if it has
some already, so that no text can end its turn; reading takes one away.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netledger.llm.batches import whole_keys
from netledger.llm.shingles import text_buffer

START, BREAK, END = (np.frombuffer(x, np.uint8) for x in (b"<|im_start|>", b"\n", b"<|im_end|>\n"))
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(texts: pa.ChunkedArray) -> pa.ChunkedArray:
    return pc.replace_substring_regex(pc.fill_null(texts, ""), r"<(\\*)\|", r"<\\\1|")


def escape_role(roles: pa.ChunkedArray) -> pa.ChunkedArray:
    """A role is one line; line ends are written as ``\\n``."""
    roles = pc.replace_substring(pc.fill_null(roles, ""), "\\", "\\\\")
    return escape(pc.replace_substring(roles, "\n", "\\n"))


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def assemble(roles: pa.ChunkedArray, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All turns in one buffer, and where each of their five segments begins; the last offset is the end."""
    parts = [text_buffer(escape_role(roles)), text_buffer(escape(texts))]
    rows = len(roles)
    lengths = np.stack([np.full(rows, len(START)), np.diff(parts[0][1]), np.full(rows, len(BREAK)), np.diff(parts[1][1]),
                        np.full(rows, len(END))], axis=1)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    out = np.empty(offsets[-1], np.uint8)
    for segment, fixed in ((0, START), (2, BREAK), (4, END)):
        out[offsets[segment:-1:5, None] + np.arange(len(fixed))] = fixed
    for segment, (data, begins) in zip((1, 3), parts):
        out[np.repeat(offsets[segment:-1:5] - begins[:-1], np.diff(begins)) + np.arange(len(data))] = data
    return out, offsets


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_keys(batches, 1):
        conversation, roles, texts = (table.column(c) for c in ("conv_id", "role", "text"))
        data, offsets = assemble(roles, texts)
        ids = conversation.combine_chunks()
        changed = pc.fill_null(pc.not_equal(ids[1:], ids[:-1]), True).to_numpy(zero_copy_only=False)
        nulls = ids.is_null().to_numpy(zero_copy_only=False)
        first = np.concatenate([[0], np.flatnonzero(changed & ~(nulls[1:] & nulls[:-1])) + 1])
        begins = np.append(offsets[first * 5], offsets[-1])
        text = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(begins.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())
        characters = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])  # bytes that begin one
        learnt = np.flatnonzero(pc.fill_null(pc.equal(roles, "assistant"), False).to_numpy())
        owner = np.searchsorted(first, learnt, "right") - 1
        counts = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(first)))]).astype(np.int32)
        spans = [characters[offsets[learnt * 5 + s]] - characters[begins[owner]] for s in (3, 4)]
        yield pa.RecordBatch.from_arrays(
            [ids.take(pa.array(first)), text, *(pa.ListArray.from_arrays(pa.array(counts), pa.array(s.astype(np.int64))) for s in spans)],
            ["conv_id", "formatted", "loss_start", "loss_end"])


def format_chats(turns: DataFrame) -> DataFrame:
    """One text per conversation of ``turns (conv_id, turn, role, text)``, and which of its characters are learnt.

    Returns ``conv_id, formatted, loss_start, loss_end``; the last two are lists, one span for each assistant text. Rows stand in
    the order of ``turn``, then role and text. Null roles and texts are empty; rows without an id form one conversation; repeated
    rows are repeated turns. Other columns are ignored. A conversation is one value and must fit in a task's memory.
    """
    rows = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(_format, f"conv_id {kind}, formatted string, loss_start array<long>, loss_end array<long>")


def read_chats(chats: DataFrame) -> DataFrame:
    """The turns in formatted conversations, and their learnt text: ``conv_id, turns, learnt, formatted``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, learnt = [], []
            for text, starts, ends in zip(*(c.to_pylist() for c in batch.columns[1:])):
                turns.append([{"role": unescape_role(r), "text": unescape(t)} for r, t in TURN.findall(text)])
                learnt.append([unescape(text[a:b]) for a, b in zip(starts, ends)])
            kinds = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])), pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(turns, kinds[0]), pa.array(learnt, kinds[1]), batch.column(1)],
                                             ["conv_id", "turns", "learnt", "formatted"])

    kind = chats.schema["conv_id"].dataType.simpleString()
    return chats.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(
        run, f"conv_id {kind}, turns array<struct<role string, text string>>, learnt array<string>, formatted string")
