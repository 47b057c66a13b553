"""Arrow batches of sorted rows, cut between keys."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _changes(table: pa.Table, keys: int) -> np.ndarray:
    """Rows whose first ``keys`` columns differ from the row before; null equals null."""
    found = np.zeros(max(table.num_rows - 1, 0), bool)
    for column in table.columns[:keys]:
        column = column.combine_chunks()
        old, new = column[:-1], column[1:]
        found |= pc.fill_null(pc.not_equal(old, new), False).to_numpy(zero_copy_only=False)
        found |= pc.xor(old.is_null(), new.is_null()).to_numpy(zero_copy_only=False)
    return np.flatnonzero(found) + 1


def whole_keys(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Tables of rows sorted by their first ``keys`` columns, each key whole in one of them."""
    kept: list[pa.Table] = []  # all of one key
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not table.num_rows:
            continue
        cuts = _changes(table, keys)
        if kept and len(_changes(pa.concat_tables([kept[-1].slice(kept[-1].num_rows - 1), table.slice(0, 1)]), keys)):
            cuts = np.concatenate([[0], cuts])
        if len(cuts):
            yield pa.concat_tables([*kept, table.slice(0, int(cuts[-1]))])
            kept = [table.slice(int(cuts[-1]))]
        else:
            kept.append(table)
    if kept:
        yield pa.concat_tables(kept)
