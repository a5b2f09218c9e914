"""Find test items whose text is contained in documents.

Short items hide in long documents, so a MinHash of a whole document says nothing about them.
Items are therefore partitioned by size, and for each size class documents are cut into
segments no longer than the items of that class: a segment inside a copied passage has its
minimum in common with the item under most permutations. Each candidate is then verified by the
exact share of the item's shingles that the whole document contains.

Documents are read where they lie; nothing of them is shuffled. Items travel to the tasks in
blocks of bounded size, one pass over the documents for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacebook.llm.words import shingle_hashes, slices, text_bytes, word_hashes

_MULTIPLIERS = np.random.Generator(np.random.PCG64(7)).integers(0, 2**32, 64, dtype=np.uint32) | np.uint32(1)


def _fold(hashed: np.ndarray) -> np.ndarray:
    return (hashed >> np.uint64(32)).astype(np.uint32)


class ItemBlock:
    """Shingles and MinHash minima of a block of items, ready for look-up."""

    def __init__(self, ids: list, texts: list[str], words: int, permutations: int, widest: int):
        hashed, ends = shingle_hashes(pa.array(texts, pa.large_string()), words)
        sets = [np.unique(hashed[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        self.words, self.permutations = words, permutations
        self.ids = [i for i, s in zip(ids, sets) if len(s)]
        self.sets = [s for s in sets if len(s)]
        counts = np.diff(word_hashes(*text_bytes(pa.array(texts, pa.large_string())))[1])
        counts = counts[counts > 0]
        #: For each number of words under ``words``: the items of that length by their one shingle.
        self.short: dict[int, dict[int, list[int]]] = {}
        for i in np.flatnonzero(counts < words).tolist():
            self.short.setdefault(int(counts[i]), {}).setdefault(int(self.sets[i][0]), []).append(i)
        #: For each segment width: per permutation the sorted minima with their items, and a
        #: table of their leading bits that turns most look-ups away.
        self.classes = {}
        self.bits = max(16, int(np.ceil(np.log2(16 * len(self.sets) + 1))))
        width_of = np.array([min(widest, 1 << (len(s).bit_length() - 1)) for s in self.sets])
        for width in np.unique(width_of):
            members = np.flatnonzero((width_of == width) & (counts >= words))
            if not len(members):
                continue
            tables = []
            for k in range(permutations):
                minima = np.array([(_fold(self.sets[i]) * _MULTIPLIERS[k]).min() for i in members])
                order = np.argsort(minima, kind="stable")
                seen = np.zeros(1 << self.bits, bool)
                seen[minima >> np.uint32(32 - self.bits)] = True
                tables.append((minima[order], members[order], seen))
            self.classes[int(width)] = tables

    def candidates(self, hashed: np.ndarray, ends: np.ndarray) -> set[tuple[int, int]]:
        """Pairs (row, item) with a segment minimum in common."""
        found = set()
        widest = max(self.classes, default=1)
        sizes = np.diff(ends)
        padded = -(-sizes // widest) * widest
        starts = np.concatenate([[0], np.cumsum(padded)])
        # The last shingle of a row fills its last segment; repeats do not move a minimum.
        inside = np.arange(starts[-1]) - np.repeat(starts[:-1], padded)
        at = np.repeat(ends[:-1], padded) + np.minimum(inside, np.repeat(np.maximum(sizes - 1, 0), padded))
        columns = np.ascontiguousarray(_fold(hashed)[at].reshape(-1, widest).T)
        first = starts // widest
        for k in range(self.permutations):
            level, width = columns * _MULTIPLIERS[k], 1
            while True:
                if width in self.classes:
                    minima, members, seen = self.classes[width][k]
                    part, segment = np.nonzero(seen[level >> np.uint32(32 - self.bits)])
                    values = level[part, segment]
                    left, right = np.searchsorted(minima, values, "left"), np.searchsorted(minima, values, "right")
                    hits = np.flatnonzero(right > left)
                    rows = np.searchsorted(first, segment[hits], "right") - 1
                    for row, a, b in set(zip(rows.tolist(), left[hits].tolist(), right[hits].tolist())):
                        found.update((row, int(i)) for i in members[a:b])
                if width == widest:
                    break
                level, width = np.minimum(level[0::2], level[1::2]), width * 2
        return found

    def contained_short(self, texts: pa.Array) -> list[tuple[int, int, int]]:
        """(row, item, 1) wherever all words of a short item follow each other in a text."""
        found = []
        for count, items in self.short.items():
            hashed, ends = shingle_hashes(texts, count)
            keys = np.array(sorted(items), np.uint64)
            at = np.minimum(np.searchsorted(keys, hashed), len(keys) - 1)
            hits = np.flatnonzero(keys[at] == hashed)
            rows = np.searchsorted(ends, hits, "right") - 1
            for row, key in set(zip(rows.tolist(), keys[at[hits]].tolist())):
                found.extend((row, item, 1) for item in items[key])
        return found

    def contained(self, texts: pa.Array, threshold: float) -> list[tuple[int, int, int]]:
        """(row, item, shared shingles) wherever a text holds the threshold's share of an item."""
        found = self.contained_short(texts)
        hashed, ends = shingle_hashes(texts, self.words)
        if not len(hashed) or not self.classes:
            return found
        by_row: dict[int, list[int]] = {}
        for row, item in sorted(self.candidates(hashed, ends)):
            by_row.setdefault(row, []).append(item)
        for row, items in by_row.items():
            own = np.unique(hashed[ends[row]:ends[row + 1]])
            for item in items:
                wanted = self.sets[item]
                at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
                shared = int((own[at] == wanted).sum())
                if shared >= threshold * len(wanted):
                    found.append((row, item, shared))
        return found


def contained_items(
    docs: DataFrame, items: DataFrame, *, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text",
    threshold: float = 0.75, words: int = 5, permutations: int = 24, widest: int = 8,
    block_items: int = 20_000, block_bytes: int = 32 << 20,
) -> DataFrame:
    """Rows (doc_id, item_id, n_shared, n_shingles, containment) for each document and test item
    of whose distinct word shingles the document contains ``threshold`` or more.

    An item under ``words`` words counts as one shingle, and a document contains it where all its
    words follow each other. Null, empty and blank texts contain nothing and are contained in
    nothing. Repeated rows give one result row per distinct finding. Other columns of either table are ignored, whatever their names.
    """
    rows = items.select(F.col(item_id).cast("long").alias("id"), F.col(text).alias("text")).where("text IS NOT NULL")
    n, size = rows.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, -(-n // block_items), -(-size // block_bytes))
    schema = "doc_id long, item_id long, n_shared long, n_shingles long, containment double"
    read = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    context = docs.sparkSession.sparkContext

    def search(block) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            wanted = block.value
            for part in slices(batches, "text", 1 << 19):
                found = wanted.contained(part.column("text"), threshold)
                if found:
                    row, item, shared = map(list, zip(*found))
                    sizes = [len(wanted.sets[i]) for i in item]
                    yield pa.record_batch([
                        part.column("doc_id").take(pa.array(row)), pa.array([wanted.ids[i] for i in item], pa.int64()),
                        pa.array(shared, pa.int64()), pa.array(sizes, pa.int64()),
                        pa.array([s / z for s, z in zip(shared, sizes)]),
                    ], ["doc_id", "item_id", "n_shared", "n_shingles", "containment"])

        return read.mapInArrow(find, schema)

    parts = []
    for k in range(blocks):
        own = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).distinct().collect()
        block = ItemBlock([r.id for r in own], [r.text for r in own], words, permutations, widest)
        parts.append(search(context.broadcast(block)))
    return reduce(DataFrame.unionAll, parts).distinct()
