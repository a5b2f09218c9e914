"""Near-duplicate embeddings through a pivot-permutation index.

Vectors are described by their nearest reference points, the pivots: similar vectors have similar
lists. An inverted list for each pair of pivots holds the vectors that have both among their
nearest, so vectors are compared only if they share two pivots or more. Cosines then decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacebook.llm.components import connected_components
from pacebook.llm.groups import whole_groups
from pacebook.llm.tables import kept


def _matrix(column: pa.Array, n: int) -> np.ndarray:
    x = column.flatten().to_numpy(zero_copy_only=False).reshape(n, -1).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _spread(sample: np.ndarray, most: int, apart: float = 0.7) -> np.ndarray:
    """Up to ``most`` unit vectors of the sample with cosines under ``apart`` between them, so that
    a dense group does not claim many pivots whose order says little."""
    sample = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    free, chosen = np.ones(len(sample), bool), []
    while free.any() and len(chosen) < most:
        chosen.append(int(free.argmax()))
        free &= sample @ sample[chosen[-1]] < apart
        free[chosen[-1]] = False
    return sample[chosen]


def _compare(batch: pa.RecordBatch, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, links, roots) for each group: the vectors linked with each one, and the smallest
    id that it reaches within the group."""
    unit = batch.column("unit").to_numpy()
    cuts = np.flatnonzero(np.concatenate([[True], unit[1:] != unit[:-1], [True]]))
    ids, copies = batch.column("id").to_numpy(), batch.column("copies").to_numpy()
    side, second = batch.column("side").to_numpy(), batch.column("second").to_numpy()
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b - a < 2:
            continue
        part = batch.slice(a, b - a)
        x = _matrix(part.column("embedding"), b - a)
        linked = x @ x.T >= threshold
        np.fill_diagonal(linked, False)
        own = side[a:b]
        if own.any():  # two blocks of a long list: only what lies between them is new
            linked &= own[:, None] != own[None, :]
        if not linked.any():
            continue
        # A pair that shares more than two pivots belongs to the list of its two first ones.
        near = part.column("near").flatten().to_numpy(zero_copy_only=False).reshape(b - a, -1)
        has = np.zeros((b - a, int(near.max()) + 1), np.float32)
        has[np.arange(b - a)[:, None], near] = 1
        has = has[:, :second[a] + 1]
        linked &= has @ has.T < 2.5
        touched = np.flatnonzero(linked.any(axis=1))
        linked = linked[np.ix_(touched, touched)]
        own_ids = ids[a:b][touched]
        roots = own_ids.copy()
        while len(roots):
            reach = np.where(linked, roots[None, :], np.iinfo(np.int64).max).min(axis=1)
            lower = np.minimum(roots, reach)
            if (lower == roots).all():
                break
            roots = lower
        yield own_ids, linked @ copies[a:b][touched], roots


def near_duplicate_vectors(
    vectors: DataFrame, *, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
    threshold: float = 0.93, pivots: int = 256, nearest: int = 6, block: int = 1000,
) -> DataFrame:
    """Rows (vec_id, n_links, component_id, kept), one per row of ``vectors``.

    Vectors link if their labels are equal and not null and their cosine is ``threshold`` or more.
    Null and zero vectors, and those with null or non-finite components, link with nothing.
    Vectors of different lengths are never compared. Equal vectors count as one until the end.
    Ids must be unique. At most ``pivots`` pivots come from a sample of
    eight times as many vectors for each length; every vector is indexed.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(label).alias("label"), F.col(embedding).cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda v: v != 0), F.lit(False))
    plain = F.transform("embedding", lambda v: v + F.lit(0.0))  # -0.0 equals 0.0
    same = F.struct("label", F.xxhash64(plain).alias("h"), F.xxhash64(F.reverse(plain)).alias("r"))
    keyed = rows.withColumn("same", F.when(usable, same))
    distinct = kept(
        keyed.where("same IS NOT NULL").groupBy("same")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    )
    lengths = [r[0] for r in distinct.select(F.size("embedding")).distinct().limit(1000).collect()]
    points = {}
    for n in lengths:
        sample = distinct.where(F.size("embedding") == n).orderBy(F.xxhash64("id"), "id").limit(8 * pivots).select("embedding").collect()
        points[n] = _spread(np.array([r[0] for r in sample]), pivots)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("embedding").offsets.to_numpy())
            for n in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == n)))
                own = points.get(int(n))
                if own is None:
                    raise ValueError("vectors of more than 1000 different lengths")
                k = min(nearest, len(own))
                near = np.sort(np.argsort(-(_matrix(part.column("embedding"), part.num_rows) @ own.T), axis=1, kind="stable")[:, :k], axis=1)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, near.size + 1, k), pa.int32()), pa.array(near.ravel(), pa.int32()))
                yield pa.record_batch([part.column("id"), lists], ["id", "near"])

    described = kept(distinct.select("id", "embedding").mapInArrow(describe, "id long, near array<int>").join(distinct, "id"))
    pairs = F.array(*[F.struct(F.get("near", F.lit(i)).alias("first"), F.get("near", F.lit(j)).alias("second")) for i, j in combinations(range(nearest), 2)])
    # With fewer than two pivots there is one list for all.
    pair = F.explode(F.when(F.size("near") > 1, F.filter(pairs, lambda p: p["second"].isNotNull())).otherwise(F.array(F.struct(F.lit(0).alias("first"), F.lit(0).alias("second")))))
    postings = described.select("id", "same.label", F.size("embedding").alias("n"), pair.alias("pair")).select("id", F.xxhash64("label", "n", "pair").alias("list"), "pair.second")
    # Long lists are cut into blocks, and every two blocks are compared by a task of their own.
    sizes = postings.groupBy("list").agg(F.count("*").alias("size")).where("size > 1").withColumn("blocks", F.ceil(F.col("size") / block).cast("int"))
    mine = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.xxhash64("list", F.least(other, mine), F.greatest(other, mine)).alias("unit"),
        F.when(other == mine, 0).when(other > mine, 1).otherwise(2).alias("side"),
    ))
    units = postings.join(sizes, "list").select("id", "second", F.explode(meetings).alias("m")).select("id", "second", "m.*")
    work = units.join(described.select("id", "near", "copies", "embedding"), "id").repartition("unit").sortWithinPartitions("unit", "id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "unit"):
            found = list(_compare(batch, threshold))
            if found:
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found)], ["id", "links", "root"])

    links = kept(work.mapInArrow(compare, "id long, links long, root long"))
    components = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (
        distinct.select("same", "id", "copies").join(counts, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
        .select("same", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    return keyed.select("id", "same").join(classes, "same", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"), (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
    )
