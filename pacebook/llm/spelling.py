"""Group the spelling variants of a corpus's words: rare words one letter away from a frequent one.

Words are compared by how often they hold each letter. Two words that differ by one inserted,
deleted or replaced letter have letter counts at a squared distance of one or two, and NumPy finds these distances
for blocks of words at once from products of their counts. Pairs at most two apart are then verified letter by letter.

Only words of equal or adjacent lengths meet. An edit leaves either the first or the second half of
the shorter word as it was, so blocks hold words of two adjacent lengths that share such a half. The work
thus grows with the words and not with their square. A block of many words is cut into parts, and each pair of parts
is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacebook.llm.groups import whole_groups
from pacebook.llm.tables import kept, small_or_shuffled

#: Letters are a to z and those from U+00C0 to U+00FF, so a letter is one byte in Latin-1.
LETTERS = "A-Za-z\\u00C0-\\u00FF"
_COLUMN = np.full(256, 90, np.int64)
_COLUMN[97:123], _COLUMN[65:91] = np.arange(26), np.arange(26)
_COLUMN[192:256] = np.arange(26, 90)


def letter_runs(docs: DataFrame, *, least: int = 6, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (doc_id, word): every maximal run of at least ``least`` letters in the whole texts.

    Only A to Z are made lower case. A null text has no words.
    """
    runs = F.regexp_extract_all(F.col(text), F.lit(f"([{LETTERS}]{{{least},}})"), F.lit(1))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(runs).alias("word")).withColumn("word", F.translate("word", capitals, capitals.lower()))


class _Words:
    """A batch of words, one for each block that it belongs to; a block's words lie together."""

    def __init__(self, batch: pa.RecordBatch):
        columns = dict(zip(batch.schema.names, batch.columns))
        self.words = [w.encode("latin-1") for w in columns["word"].to_pylist()]
        self.sizes = np.fromiter(map(len, self.words), np.int64, len(self.words))
        keys = columns["block"].dictionary_encode().indices.to_numpy()
        self.block = np.cumsum(np.concatenate([[0], keys[1:] != keys[:-1]]))
        self.short, self.side, self.part, self.crossed = (
            columns[name].to_numpy(zero_copy_only=False) for name in ("short", "side", "part", "crossed")
        )

    def tiles(self, most_rows: int = 512, most_bytes: int = 1 << 20) -> list[tuple[int, int]]:
        """Runs of few enough words, and letters if all were as long as the longest."""
        found, start = [], 0
        while start < len(self.words):
            sizes = self.sizes[start:start + most_rows]
            held = np.maximum.accumulate(sizes) * np.arange(1, len(sizes) + 1)
            found.append((start, start + max(1, int(np.searchsorted(held, most_bytes, "right")))))
            start = found[-1][1]
        return found

    def letters(self, rows: np.ndarray, width: int) -> np.ndarray:
        """The letters of words, a row each, filled up with zeros."""
        return np.frombuffer(b"".join(self.words[i].ljust(width, b"\0") for i in rows), np.uint8).reshape(len(rows), width)

    def counts(self, begin: int, end: int) -> np.ndarray:
        """How often each word holds each letter."""
        width = int(self.sizes[begin:end].max())
        at = np.arange(end - begin)[:, None] * 91 + _COLUMN[self.letters(np.arange(begin, end), width)]
        counts = np.bincount(at.ravel(), minlength=(end - begin) * 91).reshape(end - begin, 91)[:, :90]
        return counts.astype(np.float32 if width < 4096 else np.float64)

    def one_edit_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs of words differ by one inserted, deleted or replaced letter.

        Pairs that share both halves of the shorter word count only where first halves are compared.
        """
        short, long = np.minimum(self.sizes[a], self.sizes[b]), np.maximum(self.sizes[a], self.sizes[b])
        width = int(long.max())
        x, y, column = self.letters(a, width), self.letters(b, width), np.arange(width)

        def alike(same: np.ndarray) -> np.ndarray:
            same = same & (column < short[:, None])
            return np.where(same.all(axis=1), width, np.argmin(same, axis=1))

        def reversed_letters(letters: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            return np.take_along_axis(letters, np.maximum(sizes[:, None] - 1 - column, 0), axis=1)

        begin, end = alike(x == y), alike(reversed_letters(x, self.sizes[a]) == reversed_letters(y, self.sizes[b]))
        near = ((begin < short) | (short < long)) & (begin + end >= np.where(short == long, short - 1, short))
        return near & ((self.side[a] == 0) | (begin < self.short[a] // 2))

    def near(self) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all pairs of words that share a block and are one edit apart."""
        found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64),) * 2]
        tiles = self.tiles()
        for i, (begin, end) in enumerate(tiles):
            counts = self.counts(begin, end)
            for begin_2, end_2 in tiles[i:]:
                if self.block[begin_2] > self.block[end - 1]:
                    break
                others = counts if begin_2 == begin else self.counts(begin_2, end_2)
                distance = (counts**2).sum(axis=1)[:, None] + (others**2).sum(axis=1) - 2 * (counts @ others.T)
                a, b = np.nonzero((distance <= 2) & (self.block[begin:end, None] == self.block[begin_2:end_2]))
                a, b = a + begin, b + begin_2
                # Two of the longer words meet in the block of their own length.
                use = (a < b) & (np.minimum(self.sizes[a], self.sizes[b]) == self.short[a]) & (~self.crossed[a] | (self.part[a] != self.part[b]))
                a, b = a[use], b[use]
                step = 1 + (4 << 20) // int(max(self.sizes[begin:end].max(), self.sizes[begin_2:end_2].max()))
                for at in range(0, len(a), step):
                    one, other = a[at:at + step], b[at:at + step]
                    near = self.one_edit_apart(one, other)
                    found.append((one[near], other[near]))
        ones, others = zip(*found)
        return np.concatenate(ones), np.concatenate(others)


def _blocks(words: DataFrame, most: int) -> DataFrame:
    """Rows (block, short, side, part, crossed, word, n): each word once for each block that it belongs to."""
    sides = []
    for short in (F.length("word"), F.length("word") - 1):
        half = F.floor(short / 2).cast("int")
        sides.append(F.struct(short.alias("short"), F.lit(0).alias("side"), F.substring("word", F.lit(1), half).alias("half")))
        sides.append(F.struct(short.alias("short"), F.lit(1).alias("side"), F.substring("word", F.length("word") - (short - half) + 1, short - half).alias("half")))
    halves = words.select("word", "n", F.explode(F.array(*sides)).alias("s")).select("word", "n", "s.*")
    key = ["short", "side", "half"]
    large = halves.groupBy(*key).count().where(F.col("count") > most).select(*key, F.ceil(2 * F.col("count") / most).cast("int").alias("parts"))
    parted = halves.join(small_or_shuffled(kept(large)), key, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    met = parted.withColumn("part", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    low, high = F.least("part", "other"), F.greatest("part", "other")
    return met.select(
        F.concat_ws(":", "short", "side", "half", low, high).alias("block"), "short", "side", "part", (low != high).alias("crossed"), "word", "n",
    )


def spelling_variants(words: DataFrame, *, word: str = "word", least: int = 6, often: int = 5, ratio: int = 5, most: int = 4096) -> DataFrame:
    """Rows (word, form, root, n, n_near, form_n), one per distinct word.

    ``words`` has one row for each occurrence; its words are made of the letters a to z, A to Z and U+00C0 to
    U+00FF. Those of at least ``least`` letters that occur ``often`` times or more count; ``n`` says how often. ``n_near``
    counts the words one inserted, deleted or replaced letter away. The most frequent of them (of
    equals the first in code-point order) is the word's ``form`` if it is at least ``ratio`` times as frequent, and null else.
    ``root`` is where forms of forms end, or the word itself. Null words are ignored. No more than
    ``most`` words are compared as one block. Other columns are ignored.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variants")
    counted = kept(
        words.select(F.col(word).alias("word")).where(F.length("word") >= least).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= often)
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "block"):
            a, b = _Words(batch).near()
            one, other = (batch.select(["word", "n"]).take(pa.array(k)) for k in (a, b))
            for x, y in ((one, other), (other, one)):
                yield pa.record_batch([x.column("word"), *y.columns], ["word", "near", "near_n"])

    pairs = (
        _blocks(counted, most).repartition("block").sortWithinPartitions("short", "block")
        .mapInArrow(compare, "word string, near string, near_n long")
    )
    nearest = pairs.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("most"))
    found = counted.join(nearest, "word", "left").withColumn("form_n", -F.col("most.less"))
    frequent = F.col("form_n") >= ratio * F.col("n")
    forms = kept(found.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("most.near")).alias("form"), F.when(frequent, F.col("form_n")).alias("form_n"),
    ))

    # Each form is several times as frequent as its variant, so few steps lead to the last one, and each round doubles them.
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        roots = kept(roots)
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
