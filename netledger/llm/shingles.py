"""Word shingles of Arrow text columns, hashed with numpy a whole batch at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(1, 257, dtype=np.uint64)  # never 0, so that leading zero bytes count
LOWER[65:91] += np.uint64(32)
#: Bytes hashed at once; bounds the temporary arrays, and the powers that each worker process keeps.
BLOCK = 1 << 17


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, BASE), np.full(n, np.uint64(pow(int(BASE), -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


POWERS = _powers(BLOCK)


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column and where each text starts and ends; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, 8 * column.offset)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every white-space separated word, A-Z lower-cased, and each text's word count."""
    gap = SPACE[data]
    first, last = ~gap, ~gap
    first[1:] &= gap[:-1]
    last[:-1] &= gap[1:]
    edge = offsets[:-1][offsets[:-1] < len(data)]
    first[edge] = ~gap[edge]
    edge = offsets[1:][offsets[1:] > 0] - 1
    last[edge] = ~gap[edge]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    out, i = np.zeros(len(starts), np.uint64), 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + BLOCK, "right")))
        a, b = starts[i], ends[j - 1]
        up, down = POWERS if b - a <= BLOCK else _powers(int(b - a))
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(LOWER[data[a:b]] * up[: b - a], out=sums[1:])
        out[i:j] = mix((sums[ends[i:j] - a] - sums[starts[i:j] - a]) * down[starts[i:j] - a])
        i = j
    return out, np.diff(np.searchsorted(starts, offsets))


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``words`` words, end to end, and their offsets.

    A text of fewer words is one run as a whole; one without words has none.
    """
    hashed, counts = word_hashes(*text_buffer(column))
    begins = np.cumsum(counts) - counts
    sizes = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    out = np.zeros(offsets[-1], np.uint64)
    if len(hashed) >= words:
        text = np.repeat(np.arange(len(counts)), counts)
        runs = hashed[: len(hashed) - words + 1]
        for i in range(1, words):
            runs = mix(runs) + hashed[i : len(hashed) - words + 1 + i]
        out[np.repeat(counts >= words, sizes)] = runs[text[: len(runs)] == text[words - 1 :]]
    for n in range(1, words):
        short = np.flatnonzero(counts == n)
        run = hashed[begins[short]]
        for i in range(1, n):
            run = mix(run) + hashed[begins[short] + i]
        out[offsets[short]] = run
    out = mix(out)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        out[a:b].sort()
    keep = np.ones(len(out), bool)
    keep[1:] = out[1:] != out[:-1]
    keep[offsets[:-1][sizes > 0]] = True
    return out[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]
