"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A trigram's vector binds those of its letters, each
rotated by its place, by multiplication; a text's vector bundles those of its trigrams by addition.
A language's prototype bundles its training texts, and a text gets the language whose prototype
has the highest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pacebook.llm.words import slices

DIMENSIONS = 1024
UNKNOWN = "und"


class TrigramVectors:
    """Counts the trigrams of texts and holds the vectors of those met so far, up to a bound."""

    def __init__(self, dimensions: int = DIMENSIONS, most: int = 40_000):
        self.dimensions, self.most = dimensions, most
        characters = (chr(c) if not 0xD800 <= c < 0xE000 else " " for c in range(0x110000))
        #: The lower-case letter of each code point, or 0 for what is no letter.
        self.letter = np.fromiter((ord(c.lower()[0]) if c.isalpha() else 0 for c in characters), np.uint32, 0x110000)
        self.keys = np.zeros(0, np.int64)
        self.rows = np.zeros((0, dimensions), np.int8)

    def _letters(self, points: np.ndarray) -> np.ndarray:
        """The vectors of letters, by their code points."""
        made = np.empty((len(points), self.dimensions), np.int8)
        for i, point in enumerate(points.tolist()):
            made[i] = np.random.Generator(np.random.PCG64(point)).integers(0, 2, self.dimensions, dtype=np.int8)
        return 2 * made - 1

    def _made(self, keys: np.ndarray) -> np.ndarray:
        bound = np.ones((len(keys), self.dimensions), np.int8)
        for place, point in enumerate((keys >> 42, keys >> 21 & 0x1FFFFF, keys & 0x1FFFFF)):
            letters, number = np.unique(point, return_inverse=True)
            bound *= np.roll(self._letters(letters), 2 - place, axis=1)[number]
        return bound

    def vectors(self, keys: np.ndarray) -> np.ndarray:
        """Row numbers in ``self.rows`` for sorted distinct trigrams, at most ``most`` of them."""
        new = keys[~np.isin(keys, self.keys, assume_unique=True)]
        if len(new):
            if len(self.keys) + len(new) > self.most:
                self.keys, self.rows, new = self.keys[:0], self.rows[:0], keys
            all_keys = np.concatenate([self.keys, new])
            order = np.argsort(all_keys)
            self.keys, self.rows = all_keys[order], np.concatenate([self.rows, self._made(new)])[order]
        return np.searchsorted(self.keys, keys)

    def bundled(self, keys: np.ndarray, rows: np.ndarray, number: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
        """The sum of the vectors of each of ``n`` rows; entries say how often a row holds which trigram, by rising rows."""
        sums = np.zeros((n, self.dimensions), np.float32)
        for first in range(0, len(keys), self.most):
            at = self.vectors(keys[first:first + self.most])
            own = slice(None) if len(keys) <= self.most else (number >= first) & (number < first + self.most)
            row, place, weight = rows[own], at[number[own] - first], counts[own].astype(np.float32)
            cuts = np.searchsorted(row, np.arange(n + 1))
            for i in np.flatnonzero(np.diff(cuts)):
                for begin in range(cuts[i], cuts[i + 1], 4096):
                    part = slice(begin, min(begin + 4096, cuts[i + 1]))
                    sums[i] += weight[part] @ self.rows[place[part]].astype(np.float32)
        return sums

    def counted(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct trigrams, then row, trigram number and count for each row's trigrams."""
        values = [t or "" for t in texts.to_pylist()]
        # Every text has a boundary of its own on both sides, so each letter is the middle of one trigram.
        points = np.frombuffer("".join([f"\n{v}\n" for v in values]).encode("utf-32-le", "replace"), np.uint32)
        letters = self.letter[points]
        sizes = np.array([len(v) + 2 for v in values])
        keep = np.ones(len(letters), bool)
        keep[1:] = (letters[1:] != 0) | (letters[:-1] != 0)
        keep[np.cumsum(sizes) - sizes] = True
        row = np.repeat(np.arange(len(values)), sizes)[keep]
        letters = letters[keep]
        present = np.flatnonzero(np.bincount(letters, minlength=1))
        place = np.zeros(int(present[-1]) + 1, np.int64)
        place[present] = np.arange(len(present))
        dense, k = place[letters], len(present)
        code = (dense[:-2] * k + dense[1:-1]) * k + dense[2:]
        within = (row[:-2] == row[2:]) & (letters[1:-1] != 0)
        keyed = np.sort(row[:-2][within] * k**3 + code[within])
        at = np.flatnonzero(np.concatenate([[True], keyed[1:] != keyed[:-1]])) if len(keyed) else np.zeros(0, np.int64)
        counts = np.diff(np.append(at, len(keyed)))
        rows, codes = np.divmod(keyed[at], k**3)
        distinct, number = np.unique(codes, return_inverse=True)
        keys = (present[distinct // (k * k)] << 42) | (present[distinct // k % k] << 21) | present[distinct % k]
        return keys.astype(np.int64), rows, number, counts


_shared: list[TrigramVectors] = []


def _trigrams() -> TrigramVectors:
    """One table of vectors for each Python worker."""
    if not _shared:
        _shared.append(TrigramVectors())
    return _shared[0]


def language_prototypes(docs: DataFrame, learn: Column, *, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """A unit vector for each non-null language among the rows where ``learn`` holds.

    Tasks bundle their own texts; Spark adds up one vector per language and task.
    """
    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trigrams, sums = _trigrams(), {}
        for part in slices(batches, "text", 1 << 20):
            keys, rows, number, counts = trigrams.counted(part.column("text"))
            names, place = np.unique(np.array(part.column("lang").to_pylist(), object), return_inverse=True)
            # How often each language, not each text, holds which trigram.
            held = np.bincount(place[rows] * len(keys) + number, counts, len(names) * len(keys)) if len(keys) else np.zeros(0)
            entries = np.flatnonzero(held)
            if len(entries):
                own, number = np.divmod(entries, len(keys))
                for name, vector in zip(names, trigrams.bundled(keys, own, number, held[entries], len(names))):
                    sums[name] = sums.get(name, 0) + vector.astype(np.float64)
        yield pa.record_batch([
            pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64())),
        ], ["lang", "vector"])

    rows = docs.where(learn & F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
    added = rows.mapInArrow(bundle, "lang string, vector array<double>").select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("x")).collect()
    made: dict[str, np.ndarray] = {}
    for r in added:
        made.setdefault(r.lang, np.zeros(DIMENSIONS))[r.pos] = r.x
    return {name: v / np.linalg.norm(v) for name, v in sorted(made.items()) if v.any()}


def predicted_languages(
    docs: DataFrame, prototypes: dict[str, np.ndarray], *, doc_id: str = "doc_id", text: str = "text", also: tuple[str, ...] = (),
) -> DataFrame:
    """Rows (doc_id, lang_pred, score, n_trigrams), one per row; score is the cosine, at least 0.

    ``und`` with score 0 where the text is null or without letters, or no language was learned.
    Equal cosines go to the first language by name. n_trigrams counts distinct trigrams and is 0
    only for texts that are null or without letters. The columns ``also`` follow as they are;
    others are ignored.
    """
    names = [*prototypes, UNKNOWN]
    matrix = np.array([prototypes[n] for n in names[:-1]], np.float32).reshape(-1, DIMENSIONS)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trigrams = _trigrams()
        for part in slices(batches, "text", 1 << 20):
            n = part.num_rows
            best, score = np.full(n, len(names) - 1), np.zeros(n)
            keys, rows, number, counts = trigrams.counted(part.column("text"))
            cuts = np.searchsorted(rows, np.arange(n + 1))
            if len(keys) and len(matrix):
                bundled = trigrams.bundled(keys, rows, number, counts, n)
                size = np.linalg.norm(bundled, axis=1)
                some = np.diff(cuts) > 0
                cosines = bundled @ matrix.T / np.maximum(size, 1e-9)[:, None]
                best[some] = cosines.argmax(axis=1)[some]
                score[some] = np.clip(cosines.max(axis=1), 0, 1)[some]
            yield pa.record_batch([
                part.column("doc_id"), pa.array([names[b] for b in best], pa.string()), pa.array(score, pa.float64()),
                pa.array(np.diff(cuts), pa.int64()), *[part.column(c) for c in also],
            ], ["doc_id", "lang_pred", "score", "n_trigrams", *also])

    schema = StructType.fromDDL("doc_id long, lang_pred string, score double, n_trigrams long")
    read = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), *also)
    return read.mapInArrow(predict, StructType([*schema, *[docs.schema[c] for c in also]]))


def least_scores(labelled: DataFrame, *, least: int = 32, enough: int = 100) -> list[tuple[int, float]]:
    """Pairs (distinct trigrams, score) in rising order of trigrams: from so many on, up to the next
    pair, a text with a lower score is in none of the learned languages.

    ``labelled`` holds rows of ``predicted_languages`` whose language is known. Cosines rise with
    the number of distinct trigrams, so each limit comes from labelled texts of similar size.
    It is half the score that 99 of 100 of those reach, which leaves room for rare words and for
    languages with few examples. Under ``least`` trigrams chance decides, and there is no limit.
    Sizes with fewer than ``enough`` labelled texts keep the limit of smaller ones.
    """
    size = F.floor(F.log2("n_trigrams")).cast("int")
    rows = labelled.where(F.col("n_trigrams") >= least).groupBy(size.alias("size")).agg(
        F.count("*").alias("n"), F.percentile_approx("score", 0.01).alias("reached"),
    ).collect()
    return sorted((max(least, 1 << r.size), r.reached / 2) for r in rows if r.n >= enough)
