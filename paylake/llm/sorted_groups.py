"""Streaming over rows that Spark has sorted by group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def starts_of(table: pa.Table, columns: list[str]) -> np.ndarray:
    """Where a new group starts in a sorted table without NULLs, as row numbers beginning with 0."""
    changed = np.zeros(table.num_rows, bool)
    changed[:1] = True
    for column in map(table.column, columns):
        changed[1:] |= pc.not_equal(column.slice(1), column.slice(0, table.num_rows - 1)).to_numpy()
    return np.flatnonzero(changed)


def _same_group(one: pa.RecordBatch | pa.Table, at: int, other: pa.Table, there: int, group: list[str]) -> bool:
    return all(one.column(c)[at].as_py() == other.column(c)[there].as_py() for c in group)


def whole_groups(batches: Iterator[pa.RecordBatch], group: list[str], rows: int = 1 << 16) -> Iterator[pa.Table]:
    """Tables of about the given number of rows that never cut a group in two.

    The batches must be sorted by the columns of group. One table is held in
    memory at a time; it is longer than asked only where one group is.
    """
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if sum(t.num_rows for t in held) >= rows:
            last = held[-1]
            # The rows that still belong to the last group held: the batch is sorted, so their end is found by halving.
            low, high = 0, table.num_rows
            while low < high:
                middle = (low + high) // 2
                if _same_group(table, middle, last, last.num_rows - 1, group):
                    low = middle + 1
                else:
                    high = middle
            held.append(table.slice(0, low))
            if low == table.num_rows:
                continue
            yield pa.concat_tables(held).combine_chunks()
            held = []
            table = table.slice(low)
        held.append(table)
    if held:
        yield pa.concat_tables(held).combine_chunks()
