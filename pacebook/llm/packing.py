"""Pack pieces of text into as few sequences of a fixed capacity as possible, by best fit.

Pieces are range-sorted by length over the whole table, which gives each its rank among those of
equal length. Packing then goes in rounds. In each, every open gap, widest first, takes the longest piece that fits: a sweep
over both sorted lists finds it, and where several gaps want the same piece, their
rank decides who gets it and who the next. Gaps shrink by what they took and are sorted anew, until
nothing fits; then new sequences open for what is left.

Pieces of equal length are interchangeable, and so are gaps of equal width. A round therefore
matches runs of them, of which there are at most as many as the capacity, however large the table
is. Tasks look up where each piece went by its length and rank.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacebook.llm.tables import kept


class Placement(NamedTuple):
    """``count`` pieces of ``length`` from ``rank`` on go to as many sequences from ``sequence`` on,
    each at ``offset``."""

    length: int
    rank: int
    count: int
    sequence: int
    offset: int


def best_fit(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Where the pieces of each length go, given how many there are."""
    left = dict(sorted(((n, c) for n, c in counts.items() if c), reverse=True))
    taken = dict.fromkeys(left, 0)
    placed: list[Placement] = []
    sequences = 0

    def place(length: int, count: int, sequence: int, width: int, gaps: list[tuple[int, int, int]]) -> None:
        placed.append(Placement(length, taken[length], count, sequence, capacity - width))
        taken[length] += count
        left[length] -= count
        if width > length:
            gaps.append((width - length, sequence, count))

    while any(left.values()):
        # What is longer than half the capacity cannot share a sequence with its like. If there is
        # nothing so long, open the fewest sequences that could hold the rest.
        gaps: list[tuple[int, int, int]] = []
        most = sum(c for n, c in left.items() if 2 * n > capacity) or -(-sum(n * c for n, c in left.items()) // capacity)
        for length in left:
            count = min(left[length], most)
            if count:
                place(length, count, sequences, capacity, gaps)
                sequences, most = sequences + count, most - count
        while gaps:
            gaps.sort(key=lambda g: (-g[0], g[1]))
            lengths = [n for n in left if left[n]]
            at, narrowed = 0, []
            for width, sequence, count in gaps:
                while count:
                    while at < len(lengths) and (lengths[at] > width or not left[lengths[at]]):
                        at += 1
                    if at == len(lengths):
                        break
                    some = min(count, left[lengths[at]])
                    place(lengths[at], some, sequence, width, narrowed)
                    sequence, count = sequence + some, count - some
                if count and any(left[n] and n <= width for n in lengths):
                    narrowed.append((width, sequence, count))
            gaps = narrowed if lengths and len(narrowed) else []
    return placed


def packed(pieces: DataFrame, capacity: int = 2048, length: str = "length", order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with the columns sequence_id and offset: where each one lies.

    Pieces of a sequence follow one another without gaps from offset 0. Every length must be from
    1 to ``capacity``. ``order`` settles ties, so that equal inputs are packed alike.
    """
    columns = pieces.columns
    place = F.monotonically_increasing_id()
    ranked = kept(pieces.repartitionByRange(length, *order).sortWithinPartitions(length, *order).withColumn("_place", place))
    # A sorted partition shares at most its first and last length with others.
    runs = ranked.groupBy(F.shiftright("_place", 33).alias("part"), F.col(length).alias("n")).agg(F.min("_place").alias("first"), F.count("*").alias("count")).collect()
    totals: dict[int, int] = {}
    ahead: dict[int, tuple[int, int]] = {}
    for r in sorted(runs, key=lambda r: r.first):
        if not 1 <= r.n <= capacity:
            raise ValueError(f"a piece of length {r.n} does not fit into {capacity}")
        ahead[r.first] = totals.get(r.n, 0)
        totals[r.n] = totals.get(r.n, 0) + r["count"]
    firsts = np.array(sorted(ahead), np.int64)
    before = np.array([ahead[f] for f in firsts.tolist()], np.int64)
    plan = np.array(sorted(best_fit(totals, capacity)), np.int64).reshape(-1, 5)
    tables = pieces.sparkSession.sparkContext.broadcast((firsts, before, plan))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts, before, plan = tables.value
        keys = plan[:, 0] << 44 | plan[:, 1]
        for batch in batches:
            at = batch.column("_place").to_numpy()
            run = np.searchsorted(firsts, at, "right") - 1
            rank = before[run] + at - firsts[run]
            row = np.searchsorted(keys, batch.column(length).to_numpy().astype(np.int64) << 44 | rank, "right") - 1
            own = [batch.column(c) for c in columns]
            yield pa.record_batch(
                [*own, pa.array(plan[row, 3] + rank - plan[row, 1]), pa.array(plan[row, 4])], [*columns, "sequence_id", "offset"],
            )

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(look_up, schema)
