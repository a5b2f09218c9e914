"""Exact similarity join of texts on the Jaccard similarity of their word shingles.

The universe of shingles is cut into segments by hash. Two sets that are similar differ in few
shingles, so if there are more segments than differences, some segment holds the same subset in
both (the pigeonhole principle). Sets are indexed under the hashes of these subsets. How many
segments there are depends on the size band of the larger set. In bands of small sets a segment may
also be indexed under its subsets with one shingle deleted, which makes it count for two
differences; the cheaper allocation that covers all differences is taken.

Equal sets count as one until the end. What many texts share (a license, a common line) makes
subsets that are frequent without their texts being similar. Similar sets have more subsets in common
than the sets cover beyond all differences, so each set can leave out that many of its most frequent
ones. Groups of near copies are first joined through one member. From then on only different components
are compared, and one meets another once however many subsets their members have in common. Every set also has bitmaps of the parity of its shingles' hashes.
Two bitmaps never differ in more bits than their sets in shingles, so most pairs that only share a
passage fall out before their shingles are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pacebook.llm.components import connected_components
from pacebook.llm.groups import whole_groups
from pacebook.llm.tables import kept, small_or_shuffled
from pacebook.llm.words import mix, shingle_sets, slices


#: 64-bit words of the short bitmap of every set.
BRIEF = 8
#: How many members of a large component are compared with others at once.
GROUP = 512


class Bands:
    """Size bands and how their sets are indexed, for a threshold in percent."""

    def __init__(self, percent: int, growth: float = 1.5, slack: float = 0.1):
        self.percent, self.growth, self.slack = percent, growth, slack
        self.starts = [1]
        while self.starts[-1] < 1 << 31:
            self.starts.append(max(self.starts[-1] + 1, int(self.starts[-1] * growth)))

    def differences(self, size: int) -> int:
        """How many shingles a set of ``size`` and a similar one that is no larger differ in at most."""
        return 2 * size * (100 - self.percent) // (100 + self.percent)

    @lru_cache(maxsize=None)
    def allocation(self, band: int) -> tuple[int, bool, int]:
        """Segments, whether deletions are indexed too, and how many differences to cover."""
        low, high = self.starts[band], self.starts[band + 1] - 1
        needed = self.differences(high) + 1
        smallest = max(1, low * self.percent // 100)
        wanted = needed + (self.slack * needed + 1 if needed > 1 else 0)

        def covered(segments: int, deletions: bool) -> float:
            empty = (1 - 1 / segments) ** smallest
            single = smallest / segments * (1 - 1 / segments) ** (smallest - 1)
            filled = segments * (1 - empty)
            return filled + (filled - segments * single if deletions else 0) - (segments * empty) ** 0.5

        options = []
        for deletions in (False, True):
            segments = 1
            while covered(segments, deletions) < wanted and segments < 4 * smallest:
                segments = max(segments + 1, int(segments * 1.05))
            if needed == 1:
                segments = 1
            short = max(0.0, wanted - covered(segments, deletions)) if needed > 1 else 0.0
            cost = min(segments, high) + (high if deletions else 0) + 100 * short
            options.append((cost, deletions, segments))
        _, deletions, segments = min(options)
        return segments, deletions, needed


def _sizes_and_keys(tokens: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The size of every set and a hash of its members; an empty set has the hash 0."""
    size = np.diff(offsets)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens + np.uint64(1)), dtype=np.uint64)])
    key = mix(total[offsets[1:]] - total[offsets[:-1]] + size.astype(np.uint64))
    return size, np.where(size > 0, key, np.uint64(0))


def _parities(tokens: np.ndarray, offsets: np.ndarray, words: np.ndarray) -> pa.Array:
    """For every set a bitmap of ``words`` 64-bit words, a power of two: whether an odd number of its
    members falls on a bit."""
    size, edges = np.diff(offsets), np.concatenate([[0], np.cumsum(words)])
    spread = mix(tokens + np.uint64(3))
    word = np.repeat(edges[:-1], size) + ((spread >> np.uint64(6)).astype(np.int64) & np.repeat(words - 1, size))
    bit = word << 6 | (spread & np.uint64(63)).astype(np.int64)
    odd = (np.bincount(bit, minlength=int(edges[-1]) << 6) & 1).astype(np.uint8)
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(np.packbits(odd, bitorder="little").view(np.int64)))


def _few(unlike: Column, percent: int) -> Column:
    """Whether similar sets of the sizes ``n_1`` and ``n_2`` can have ``unlike`` differences."""
    return unlike * (100 + percent) <= (F.col("n_1") + F.col("n_2")) * (100 - percent)


def _unlike_bits() -> Column:
    """In how many bits the bitmaps ``bits_1`` and ``bits_2`` differ; one may have twice the other's length."""
    def folded(bits: str, other: str) -> Column:
        half = F.size(other)
        halves = F.zip_with(F.slice(bits, F.lit(1), half), F.slice(bits, half + 1, half), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(bits) > half, halves).otherwise(F.col(bits))

    unlike = F.zip_with(folded("bits_1", "bits_2"), folded("bits_2", "bits_1"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(unlike, F.lit(0), lambda total, x: total + x)


def _signatures(tokens: np.ndarray, offsets: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every signature its hash and its set's number; for every set what its subsets cover
    beyond the differences, in the band where that is least."""
    size = np.diff(offsets)
    hashed = mix(tokens + np.uint64(1))
    made, owners, spare = [], [], np.full(len(size), 1 << 14, np.int64)
    own_band = np.searchsorted(bands.starts, size, "right") - 1
    for band in np.unique(np.concatenate([own_band[size > 0], own_band[size > 0] + 1])):
        # A set is also sought by the larger sets of the next band.
        reaches = (own_band == band) | ((own_band < band) & (size * 100 >= bands.starts[band] * bands.percent))
        rows = np.flatnonzero(reaches & (size > 0))
        if not len(rows):
            continue
        segments, deletions, needed = bands.allocation(int(band))
        lengths = size[rows]
        at = np.arange(lengths.sum()) + np.repeat(offsets[rows] - np.cumsum(lengths) + lengths, lengths)
        row = np.repeat(rows, lengths)
        # Sets are sorted by hash, so ranges of the hash are runs.
        segment = (tokens[at] >> np.uint64(18)) * np.uint64(segments) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate([[True], (segment[1:] != segment[:-1]) | (row[1:] != row[:-1])]))
        held = np.diff(np.append(starts, len(at)))
        sums = np.add.reduceat(hashed[at], starts)
        salt = segment[starts] * np.uint64(64) + np.uint64(band)
        salt = mix(salt + np.uint64(1))
        made.append(mix(sums + salt))
        owners.append(row[starts])
        cover = np.ones(len(starts), np.int64)
        if deletions:
            cover += held > 1
            several = np.repeat(held > 1, held)
            made.append(mix(np.repeat(sums + salt, held)[several] - hashed[at][several]))
            owners.append(row[several])
        left = np.bincount(row[starts], cover, len(size))[rows].astype(np.int64) - needed
        spare[rows] = np.minimum(spare[rows], left)
        # Sets whose shingles fell into too few segments are found by prefixes: of two similar
        # sets in one order, these share a member.
        few = np.isin(row, rows[left < 0])
        if few.any():
            place = np.arange(len(at)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            few &= place <= size[row] - -(-size[row] * bands.percent // 100)
            made.append(mix(hashed[at][few] ^ mix(np.array([band + 1000], np.uint64))))
            owners.append(row[few])
    if not made:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), spare
    return np.concatenate(made), np.concatenate(owners), spare


def _shared_subsets(texts: DataFrame, words: int, bands: Bands, buckets: int) -> DataFrame:
    """Rows (subset, key, weight, spare): sets that have a signature in common have a subset in common.

    Subsets with the same members are one, and ``weight`` counts their signatures.
    """
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)
        for part in slices(batches, "text", 4 << 20):
            tokens, offsets = shingle_sets(part.column("text"), words)
            size, key = _sizes_and_keys(tokens, offsets)
            # Copies within a task are indexed once.
            first = np.zeros(len(key), bool)
            first[np.unique(key, return_index=True)[1]] = True
            first &= (size > 0) & ~np.isin(key, seen)
            seen = np.concatenate([seen, key[first]])
            tokens = tokens[np.repeat(first, size)]
            key, offsets = key[first], np.concatenate([[0], np.cumsum(size[first])])
            made, owner, spare = _signatures(tokens, offsets, bands)
            bucket = (made >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            order = np.argsort(bucket * np.uint64(len(key) + 1) + owner.astype(np.uint64), kind="stable")
            made, owner, bucket = made[order].astype(np.uint32), owner[order], bucket[order]
            cuts = np.searchsorted(bucket, np.arange(buckets + 1))
            rows = []
            for b in np.flatnonzero(np.diff(cuts)):
                own = owner[cuts[b]:cuts[b + 1]]
                heads = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
                sets = own[heads]
                rows.append((
                    int(b), made[cuts[b]:cuts[b + 1]].tobytes(), key[sets].tobytes(),
                    np.diff(np.append(heads, len(own))).astype(np.uint32).tobytes(), spare[sets].astype(np.int16).tobytes(),
                ))
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], ["bucket", "signatures", "keys", "counts", "spare"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "bucket"):
            bucket = batch.column("bucket").to_numpy()
            for value in np.unique(bucket):
                part = batch.slice(int(np.searchsorted(bucket, value)), int((bucket == value).sum()))
                signature, key, number, spare = (
                    np.concatenate([np.frombuffer(v.as_buffer(), kind) for v in part.column(name)])
                    for name, kind in (("signatures", np.uint32), ("keys", np.uint64), ("counts", np.uint32), ("spare", np.int16))
                )
                keyed = np.sort(signature.astype(np.uint64) << np.uint64(32) | np.arange(len(signature), dtype=np.uint64))
                order = (keyed & np.uint64(0xFFFFFFFF)).astype(np.int64)
                signature = (keyed >> np.uint64(32)).astype(np.uint32)
                same = signature[1:] == signature[:-1]
                often = np.concatenate([same, [False]]) | np.concatenate([[False], same])
                owner = np.searchsorted(np.cumsum(number), order[often], "right")
                signature, key, spare = signature[often], key[owner], spare[owner]
                order = np.lexsort((key, signature))
                signature, key, spare = signature[order], key[order], spare[order]
                fresh = np.ones(len(key), bool)
                fresh[1:] = (key[1:] != key[:-1]) | (signature[1:] != signature[:-1])
                signature, key, spare = signature[fresh], key[fresh], spare[fresh]
                if not len(key):
                    continue
                heads = np.flatnonzero(np.concatenate([[True], signature[1:] != signature[:-1]]))
                length = np.diff(np.append(heads, len(key)))
                members = mix(np.add.reduceat(mix(key), heads) + length.astype(np.uint64))
                distinct, first, weight = np.unique(members, return_index=True, return_counts=True)
                use = np.flatnonzero(length[first] > 1)
                size = length[first][use]
                at = np.arange(size.sum()) + np.repeat(heads[first[use]] - np.cumsum(size) + size, size)
                yield pa.record_batch([
                    pa.array(np.repeat(distinct[use], size).view(np.int64)), pa.array(key[at].view(np.int64)),
                    pa.array(np.repeat(weight[use], size).astype(np.int64)), pa.array(spare[at].astype(np.int32)), pa.array(np.repeat(size, size)),
                ], ["subset", "key", "weight", "spare", "size"])

    indexed = texts.mapInArrow(index, "bucket long, signatures binary, keys binary, counts binary, spare binary")
    return (
        indexed.repartition(buckets, "bucket").sortWithinPartitions("bucket")
        .mapInArrow(meet, "subset long, key long, weight long, spare int, size long")
    )


def _verified(texts: DataFrame, pairs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set keys whose similarity reaches the threshold.

    A set that many others are compared with is sent to several tasks, each with some of them.
    """
    pairs = kept(pairs)
    load = pairs.groupBy("a").agg(F.ceil(F.count("*") / 500).cast("int").alias("parts"))
    spread = pairs.join(load, "a").withColumn("part", F.pmod(F.xxhash64("b"), "parts").cast("int"))
    others = spread.select(F.col("b").alias("key"), F.xxhash64("a", "part").alias("group"), F.lit(1).alias("role"))
    centres = spread.select(F.col("a").alias("key"), F.xxhash64("a", "part").alias("group"), F.lit(0).alias("role")).distinct()
    wanted = centres.unionAll(others).groupBy("key").agg(F.collect_list(F.struct("group", "role")).alias("groups"))
    wanted = wanted.join(members.groupBy("key").agg(F.min("id").alias("id")), "key").select("id", F.col("key").alias("expected"), "groups")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 1 << 20):
            tokens, offsets = shingle_sets(part.column("text"), words)
            _, key = _sizes_and_keys(tokens, offsets)
            own = [tokens[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
            right = pa.array(key.view(np.int64) == part.column("expected").to_numpy())
            made = pa.record_batch([part.column("expected"), part.column("groups"), pa.array(own, pa.binary())], ["key", "groups", "tokens"])
            yield made.filter(right)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, centre_key, centre_group = np.zeros(0, np.uint64), 0, None
        for batch in batches:
            found = []
            for key, group, role, tokens in zip(*(c.to_pylist() for c in batch.columns)):
                own = np.frombuffer(tokens, np.uint64)
                if role == 0:
                    centre, centre_key, centre_group = own, key, group
                elif group == centre_group and len(own):
                    at = np.minimum(np.searchsorted(centre, own), len(centre) - 1)
                    shared = int((centre[at] == own).sum())
                    if 100 * shared >= percent * (len(own) + len(centre) - shared):
                        found.append((centre_key, key))
            if found:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)], ["a", "b"])

    sets = texts.join(small_or_shuffled(kept(wanted), 500_000), "id").select("text", "expected", "groups").mapInArrow(read, "key long, groups array<struct<group:long,role:int>>, tokens binary")
    return (
        sets.select("key", F.explode("groups").alias("g"), "tokens").select("key", "g.group", "g.role", "tokens")
        .repartition("group").sortWithinPartitions("group", "role").mapInArrow(compare, "a long, b long")
    )


def _close_members(sets: DataFrame, components: DataFrame, met: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets from different components that have a subset in common, unless bitmaps tell them apart.

    ``met`` says which components occur under a subset. Near copies have hundreds of subsets in
    common, so a component stands for all its members there: by the bitmap of one of them, and how
    far the others are from it. Only then are members compared, those of a large component in groups.
    """
    linked = sets.join(components, "key")
    centre = sets.select(F.col("key").alias("component"), F.col("brief").alias("centre"))
    far = sum((F.bit_count(F.col("brief")[w].bitwiseXOR(F.col("centre")[w])) for w in range(BRIEF)), F.lit(0))
    summed = linked.join(centre, "component").groupBy("component").agg(
        F.min("n").alias("low"), F.max("n").alias("n"), F.first("centre").alias("brief"), F.max(far).alias("radius"), F.count("*").alias("members"),
    )
    alone = sets.join(components, "key", "left_anti").select(
        F.col("key").alias("component"), F.col("n").alias("low"), "n", "brief", F.lit(0).alias("radius"), F.lit(1).alias("members"),
    )
    listed = kept(met.join(summed.unionByName(alone), "component"))
    one, other = (listed.select("subset", *[F.col(c).alias(f"{c}_{k}") for c in ("component", "low", "n", "brief", "radius", "members")]) for k in (1, 2))
    unlike = sum((F.bit_count(F.col("brief_1")[w].bitwiseXOR(F.col("brief_2")[w])) for w in range(BRIEF)), -F.col("radius_1") - F.col("radius_2"))
    pairs = kept(
        one.join(other, "subset").where(
            (F.col("component_1") < F.col("component_2")) & (F.col("n_1") * 100 >= F.col("low_2") * percent)
            & (F.col("n_2") * 100 >= F.col("low_1") * percent) & _few(unlike, percent)
        ).select(*[f"{c}_{k}" for c in ("component", "members") for k in (1, 2)]).distinct()
    )

    single = pairs.where("members_1 = 1 AND members_2 = 1").select(F.col("component_1").alias("key_1"), F.col("component_2").alias("key_2"))
    for k in (1, 2):
        single = single.join(sets.select(F.col("key").alias(f"key_{k}"), F.col("n").alias(f"n_{k}"), F.col("bits").alias(f"bits_{k}")), f"key_{k}")
    single = single.where(_few(_unlike_bits(), percent)).select(F.col("key_1").alias("a"), F.col("key_2").alias("b"))

    # The members of a large component are spread over groups, and those of the smaller one go to each.
    first_larger = F.col("members_1") >= F.col("members_2")
    groups = F.ceil(F.greatest("members_1", "members_2") / GROUP).cast("int")
    large = pairs.where("members_1 > 1 OR members_2 > 1").select(
        F.when(first_larger, F.col("component_1")).otherwise(F.col("component_2")).alias("hub"),
        F.when(first_larger, F.col("component_2")).otherwise(F.col("component_1")).alias("component"), groups.alias("groups"),
    )
    placed = sets.join(components, "key", "left").select("key", "n", "bits", F.coalesce("component", "key").alias("component"))
    hubs = large.select(F.col("hub").alias("component"), "groups").distinct()
    held = placed.join(hubs, "component").select(
        F.xxhash64("component", F.pmod(F.xxhash64("key"), "groups").cast("int")).alias("group"), F.lit(0).alias("role"), "key", "n", "bits",
    )
    sent = placed.join(large, "component").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("groups") - 1))).select(
        F.xxhash64("hub", "part").alias("group"), F.lit(1).alias("role"), "key", "n", "bits",
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, members, tables = None, [], {}
        for batch in batches:
            found = [np.zeros((0, 2), np.int64)]
            bits = batch.column("bits")
            flat, edges = bits.values.to_numpy().view(np.uint64), bits.offsets.to_numpy()
            for i, (group, role, key, n) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("group", "role", "key", "n")))):
                own = flat[edges[i]:edges[i + 1]]
                if group != current:
                    current, members, tables = group, [], {}
                if role == 0:
                    members.append((key, n, own.copy()))
                    continue
                if len(own) not in tables:
                    tables[len(own)] = _folded_members(members, len(own))
                for width, keys, sizes, table in tables[len(own)]:
                    mine = np.bitwise_xor.reduce(own.reshape(-1, width), axis=0)
                    unlike = np.bitwise_count(table ^ mine).sum(axis=1, dtype=np.int64)
                    close = (unlike * (100 + percent) <= (sizes + n) * (100 - percent)) & (np.minimum(sizes, n) * 100 >= np.maximum(sizes, n) * percent)
                    found.append(np.stack([keys[close], np.full(int(close.sum()), key)], axis=1))
            a, b = np.concatenate(found).T
            yield pa.record_batch([pa.array(np.ascontiguousarray(x)) for x in (a, b)], ["a", "b"])

    return single.unionAll(
        held.unionAll(sent).repartition("group").sortWithinPartitions("group", "role").mapInArrow(compare, "a long, b long")
    ).distinct()


def _folded_members(members: list[tuple[int, int, np.ndarray]], width: int) -> list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Tables of members whose bitmaps have one width, folded to ``width`` where they are longer."""
    made = []
    for own in {len(bits) for _, _, bits in members}:
        keys, sizes, bits = zip(*[m for m in members if len(m[2]) == own])
        folded = np.bitwise_xor.reduce(np.stack(bits).reshape(len(bits), -1, min(own, width)), axis=1)
        made.append((min(own, width), np.array(keys, np.int64), np.array(sizes, np.int64), folded))
    return made


def similar_texts(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 75,
    bucket_bytes: int = 24 << 20,
) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id), one per row of ``docs``.

    Texts link if their sets of distinct shingles have a Jaccard similarity of ``percent`` % or more;
    ``component_id`` is the smallest id that links lead to. A text with fewer words than a shingle
    has one shingle, its whole sequence. Null texts and those without words link with nothing.
    Ids must be unique; repeated rows with one id and text do no harm. Other columns are ignored.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    bands = Bands(percent)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 1 << 20):
            tokens, offsets = shingle_sets(part.column("text"), words)
            size, key = _sizes_and_keys(tokens, offsets)
            fitting = 1 << np.ceil(np.log2(np.maximum(size / 32, 1))).astype(np.int64)
            yield pa.record_batch([
                part.column("id"), pa.array(size, pa.int64()), pa.array(key.view(np.int64)),
                _parities(tokens, offsets, np.full(len(size), BRIEF)), _parities(tokens, offsets, fitting),
            ], ["id", "n", "key", "brief", "bits"])

    members = kept(texts.mapInArrow(measure, "id long, n long, key long, brief array<long>, bits array<long>"))
    total = members.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    subsets = kept(_shared_subsets(texts, words, bands, max(partitions, -(-4 * total // bucket_bytes))))
    sets = members.where("n > 0").groupBy("key").agg(*[F.first(c).alias(c) for c in ("n", "brief", "bits")])

    # First every set is compared with one that shares the most subsets with it, among those that
    # have most in common with all others: the text that near copies were made from, not a copy.
    shared = subsets.groupBy("key").agg(F.sum(F.col("weight") * F.col("size")).alias("shared"))
    centres = subsets.join(shared, "key").groupBy("subset").agg(F.max(F.struct("shared", "key")).alias("most")).select("subset", F.col("most.key").alias("centre"))
    votes = subsets.join(centres, "subset").where("key <> centre").groupBy("key", "centre").agg(F.sum("weight").alias("weight"), F.min("spare").alias("spare"))
    best = votes.where("2 * weight > spare").groupBy("key").agg(F.max_by("centre", F.struct("weight", "centre")).alias("a")).select("a", F.col("key").alias("b"))
    links = kept(_verified(texts, best, members, words, percent))
    components = connected_components(links)

    # Then whatever may still link two components.
    rarest_last = Window.partitionBy("key").orderBy(F.desc("size"), "subset")
    needed = subsets.withColumn("so_far", F.sum("weight").over(rarest_last)).where("so_far > spare").select("subset", "key")
    placed = needed.join(components.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    mixed = placed.groupBy("subset").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("subset")
    met = placed.join(mixed, "subset").select("subset", "component").distinct()
    rest = _close_members(sets, components.withColumnRenamed("node", "key"), met, percent)
    links = links.unionAll(_verified(texts, rest, members, words, percent))
    components = kept(connected_components(links).withColumnRenamed("node", "key"))

    classes = members.groupBy("key").agg(F.min("id").alias("least")).join(components, "key", "left").withColumn("component", F.coalesce("component", "key"))
    lowest = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    named = classes.join(lowest, "component").where("key <> 0").select("key", "component_id")
    return members.join(named, "key", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"),
    )
