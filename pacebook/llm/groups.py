"""Sorted record batches cut so that no group is split between two of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pacebook.llm.words import release_memory


def _joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(parts).combine_chunks()
    return pa.record_batch([c.combine_chunks() if c.num_chunks != 1 else c.chunk(0) for c in table.columns], table.column_names)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Batches of whole groups, from batches that are sorted by the non-null column ``key``."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        start = pc.index(pc.equal(keys, keys[-1]), True).as_py()
        if start or (waiting and waiting[-1].column(key)[-1] != keys[-1]):
            if start:
                waiting.append(batch.slice(0, start))
            yield _joined(waiting)
            waiting = []
        waiting.append(batch.slice(start))
    if waiting:
        yield _joined(waiting)
    waiting = []
    release_memory()


def smaller_groups(batches: Iterator[pa.RecordBatch], key: str, column: str, most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """``whole_groups``, cut between groups so that ``column`` holds about ``most`` bytes, or one group."""
    for batch in whole_groups(batches, key):
        keys = batch.column(key).to_numpy()
        ends = np.append(np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys))
        held = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)[ends - 1]
        first = 0
        while first < len(ends):
            before = held[first - 1] if first else 0
            next_one = max(first + 1, int(np.searchsorted(held, before + most, "right")))
            start = ends[first - 1] if first else 0
            yield batch.slice(start, ends[next_one - 1] - start)
            first = next_one
