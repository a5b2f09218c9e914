"""Remove long passages that occur more than once, in one document or in several.

A passage of ``length`` bytes is known by a rolling hash, and filed under its anchor: the least
hash of the short strings in it. Equal passages have equal anchors, so a first pass counts anchors
alone, one for each run of passages, and only passages whose anchor occurs again with other passages
are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacebook.llm.groups import smaller_groups
from pacebook.llm.tables import kept, small_or_shuffled
from pacebook.llm.words import _ANY_BYTE, mix, slices, text_bytes

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _hashes(data: np.ndarray, lengths: tuple[int, ...]) -> list[np.ndarray]:
    """For each length, the hashes of the strings of so many bytes that start at each byte of ``data``.

    Equal strings have equal hashes, wherever they stand.
    """
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_ANY_BYTE[data] * _powers(_BASE, len(data)), dtype=np.uint64)])
    back = _powers(_INVERSE, len(data))
    return [mix((sums[n:] - sums[:-n]) * back[:len(data) - n + 1]) for n in lengths]


def _passages(texts: pa.Array, length: int, gram: int = 16) -> tuple[np.ndarray, ...]:
    """For each run of passages with one anchor: row, first byte, end, anchor; then the hashes of
    the passages that start at each byte, and the rows' offsets."""
    data, offsets = text_bytes(texts)
    n = len(data) - length + 1
    none = np.zeros(0, np.int64)
    if n < 1:
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64), offsets
    grams, hashed = _hashes(data, (gram, length))
    # The least of every ``wide`` neighbours, from running minima within blocks.
    wide = length - gram + 1
    blocks = np.full(-(-len(grams) // wide) * wide, np.iinfo(np.uint64).max)
    blocks[:len(grams)] = grams
    blocks = blocks.reshape(-1, wide)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = np.minimum(behind[:n], ahead[wide - 1:wide - 1 + n])
    row = np.searchsorted(offsets, np.arange(n), "right") - 1
    whole = np.arange(n) + length <= offsets[row + 1]
    edge = np.ones(n, bool)
    edge[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]) | (whole[1:] != whole[:-1])
    starts = np.flatnonzero(edge)
    ends = np.append(starts[1:], n)
    use = whole[starts]
    return row[starts][use], starts[use], ends[use], anchor[starts][use], hashed, offsets


def _windows(batches: Iterator[pa.RecordBatch], length: int, most: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, int]]:
    """Batches of few texts, and where in its text a batch begins.

    A text of over ``most`` bytes comes in windows of a batch each, which overlap so that every
    passage is in just one of them.
    """
    for part in slices(batches, "text", 1 << 18):
        data, _ = text_bytes(part.column("text"))
        if part.num_rows > 1 or len(data) <= most + length:
            yield part, 0
            continue
        for at in range(0, len(data) - length + 1, most):
            window = pa.array([data[at:at + most + length - 1].tobytes()], pa.binary())
            yield part.set_column(part.schema.get_field_index("text"), "text", window), at


def _listed(anchor: np.ndarray, row: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Which runs have an anchor that their row's list holds; runs are in the order of rows."""
    cuts = np.searchsorted(row, np.arange(len(lists) + 1))
    found = np.zeros(len(row), bool)
    for i in np.flatnonzero(np.diff(cuts)):
        own = lists[i].values.to_numpy().view(np.uint64)
        if len(own):
            found[cuts[i]:cuts[i + 1]] = np.isin(anchor[cuts[i]:cuts[i + 1]], own)
    return found


def _spread(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number from each start up to its end, and which run it is of."""
    sizes = ends - starts
    run = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(run)) - (np.cumsum(sizes) - sizes)[run] + starts[run], run


def _marked_anchors(texts: DataFrame, length: int, most_runs: int) -> DataFrame:
    """Rows (id, same, few, many): the anchors of each text under which passages may occur again.

    Below ``same`` all runs of passages are equal, so all of them occur again. The others must be
    compared: ``few`` have at most ``most_runs`` runs, ``many`` have more.
    """
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _ in _windows(batches, length):
            row, start, end, anchor, hashed, _ = _passages(part.column("text"), length)
            order = np.argsort(hashed, kind="stable")
            again = np.zeros(len(hashed) + 1, np.int64)
            again[1:][order[1:][hashed[order[1:]] == hashed[order[:-1]]]] = 1
            again = np.cumsum(again)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashed, dtype=np.uint64)])
            yield pa.record_batch([
                part.column("id").take(pa.array(row)), pa.array(anchor.view(np.int64)),
                pa.array((sums[end] - sums[start]).view(np.int64)), pa.array(again[end] > again[start]),
            ], ["id", "anchor", "content", "inner"])

    found = kept(texts.mapInArrow(anchors, "id long, anchor long, content long, inner boolean"))
    use = (
        F.when((F.col("n") > 1) & (F.col("least") == F.col("most")), "same")
        .when(F.col("n") <= most_runs, "few").otherwise("many")
    )
    marked = kept(
        found.groupBy("anchor")
        .agg(F.count("*").alias("n"), F.min("content").alias("least"), F.max("content").alias("most"), F.max("inner").alias("inner"))
        .where("n > 1 or inner").select("anchor", use.alias("use"))
    )
    lists = [F.collect_set(F.when(F.col("use") == name, F.col("anchor"))).alias(name) for name in ("same", "few", "many")]
    return kept(found.join(small_or_shuffled(marked), "anchor").groupBy("id").agg(*lists))


def repeated_spans(texts: DataFrame, length: int, most_runs: int = 1000) -> DataFrame:
    """Rows (id, start, end): bytes of ``texts`` (id, text) covered by passages that occur again.

    Passages meet in one task by their anchor where it has at most ``most_runs`` runs of them. Those
    of more frequent anchors are counted one by one, so that no task gets all texts that share one.
    """
    marked = _marked_anchors(texts, length, most_runs)
    rows = texts.join(small_or_shuffled(marked, items=1 + F.size("same") + F.size("few") + F.size("many")), "id")

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, begin in _windows(batches, length):
            row, start, end, anchor, hashed, offsets = _passages(part.column("text"), length)
            offsets = offsets - begin
            use = np.flatnonzero(_listed(anchor, row, part.column("same")))
            first = np.ones(len(use), bool)
            first[1:] = (start[use[1:]] != end[use[:-1]]) | (row[use[1:]] != row[use[:-1]])
            last = np.append(first[1:], True)[:len(use)]
            own = row[use[first]]
            ids = part.column("id").take(pa.array(own))
            yield pa.record_batch([
                ids, ids, pa.array(start[use[first]] - offsets[own]), pa.array(end[use[last]] - 1 + length - offsets[own]), pa.nulls(len(own), pa.binary()),
            ], ["key", "id", "start", "end", "bytes"])
            use = _listed(anchor, row, part.column("few"))
            row, start, end, anchor = row[use], start[use], end[use], anchor[use]
            # A run's bytes are far fewer than those of the hashes of its passages.
            data, _ = text_bytes(part.column("text"))
            yield pa.record_batch([
                pa.array(anchor.view(np.int64)), part.column("id").take(pa.array(row)), pa.array(start - offsets[row]), pa.array(end - 1 + length - offsets[row]),
                pa.array([data[a:b - 1 + length].tobytes() for a, b in zip(start, end)], pa.binary()),
            ], ["key", "id", "start", "end", "bytes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in smaller_groups(batches, "key", "bytes", 1 << 19):
            known = pc.is_null(batch.column("bytes"))
            yield batch.filter(known).select(["id", "start", "end"])
            batch = batch.filter(pc.invert(known))
            if not batch.num_rows:
                continue
            data, offsets = text_bytes(batch.column("bytes"))
            place, run = _spread(offsets[:-1], offsets[1:] - length + 1)
            _, number, times = np.unique(_hashes(data, (length,))[0][place], return_inverse=True, return_counts=True)
            use = times[number] > 1
            starts = batch.column("start").to_numpy()[run] + place - offsets[run]
            yield from merged(batch.column("id").take(pa.array(run[use])), starts[use])

    def merged(ids: pa.Array, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Spans of passages that start at successive bytes."""
        own = ids.to_numpy()
        first = np.ones(len(own), bool)
        first[1:] = (own[1:] != own[:-1]) | (starts[1:] != starts[:-1] + 1)
        last = np.append(first[1:], True)[:len(own)]
        yield pa.record_batch([pa.array(own[first]), pa.array(starts[first]), pa.array(starts[last] + length)], ["id", "start", "end"])

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, begin in _windows(batches, length):
            row, start, end, anchor, hashed, offsets = _passages(part.column("text"), length)
            offsets = offsets - begin
            use = _listed(anchor, row, part.column("many"))
            place, run = _spread(start[use], end[use])
            row = row[use][run]
            yield pa.record_batch([
                pa.array(hashed[place].view(np.int64)), part.column("id").take(pa.array(row)), pa.array(place - offsets[row]),
            ], ["hash", "id", "start"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from merged(batch.column("id"), batch.column("start").to_numpy())

    spans = "id long, start long, end long"
    found = (
        rows.select("id", "text", "same", "few").mapInArrow(candidates, "key long, id long, start long, end long, bytes binary")
        .repartition("key").sortWithinPartitions("key").mapInArrow(compare, spans)
    )
    if marked.where(F.size("many") > 0).isEmpty():
        return found
    passages = rows.where(F.size("many") > 0).select("id", "text", "many").mapInArrow(single, "hash long, id long, start long")
    again = kept(passages.groupBy("hash").count().where("count > 1").select("hash"))
    return found.union(passages.join(small_or_shuffled(again), "hash").select("id", "start").mapInArrow(joined, spans))


def without_repeats(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", length: int = 400, most_runs: int = 1000, with_bytes: bool = True,
) -> DataFrame:
    """Rows (doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept), one per row of ``docs``.

    Every byte of a passage of ``length`` bytes that also starts anywhere else is removed, the
    first occurrence too; ``kept`` holds the other bytes, unless ``with_bytes`` is false. Occurrences may overlap. A null text is
    empty, and texts shorter than ``length`` stay whole. Ids must be unique. Other columns are ignored.
    ``most_runs`` says how many runs of passages may meet in one task; it does not change the result.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    spans = kept(repeated_spans(texts, length, most_runs).groupBy("id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 1 << 20):
            made = []
            for own, spans in zip(part.column("text").to_pylist(), part.column("spans").to_pylist()):
                data, merged = own.encode(), []
                for s in spans or ():
                    if merged and s["start"] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], s["end"])
                    else:
                        merged.append([s["start"], s["end"]])
                edges = [0, *(x for s in merged for x in s), len(data)]
                left = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                made.append((len(data), len(data) - len(left), len(merged), sha256(left).hexdigest(), left if with_bytes else None))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.record_batch([part.column("id"), *(pa.array(c, k) for c, k in zip(zip(*made), kinds))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    result = texts.join(small_or_shuffled(spans, items=1 + F.size("spans")), "id", "left").select("id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary",
    )
    return result if with_bytes else result.drop("kept")
