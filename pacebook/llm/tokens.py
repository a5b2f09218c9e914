"""Byte-level BPE token ids of whole texts.

Such a tokenizer never joins a word with the white space after it, so a text's ids are those of its
words with the space before them. Each task tokenizes a word once and looks it up from then on.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacebook.llm.words import slices, spaced_words, text_bytes

#: How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space beyond ASCII, beside which words are not told apart by bytes.
_OTHER_SPACE = re.compile("[\x1c-\x1f\x85\xa0  -     　]")


def byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The vocabulary of a byte-level tokenizer file by bytes: printable bytes stand for
    themselves, the others in turn for the characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    return {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if all(c in byte for c in token)}


class WordTokenizer:
    """Token ids of texts, with a bounded memory of the words met so far."""

    def __init__(self, definition: str, most_words: int = 2_000_000):
        parsed = json.loads(definition)
        special = {t["content"]: t["id"] for t in parsed.get("added_tokens", ())}
        self.special = re.compile("|".join(map(re.escape, special)).encode() or b"(?!)")
        ranks = byte_ranks({t: i for t, i in parsed["model"]["vocab"].items() if t not in special})
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.most_words = most_words
        self._forget()

    def _forget(self) -> None:
        self.words = np.zeros(0, np.uint64)
        self.at, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool, self.used = np.empty(1 << 16, np.uint32), 0

    def _ids(self, text: str, special: object) -> list[int]:
        return self.encoding.encode(text, allowed_special="all") if special else self.encoding.encode_ordinary(text)

    def _learn(self, hashed: np.ndarray, texts: list[bytes]) -> None:
        if len(self.words) + len(hashed) > max(self.most_words, len(hashed)):
            self._forget()
        ids = [self._ids(t.decode("utf-8", "replace"), self.special.search(t)) for t in texts]
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.uint32, int(size.sum()))
        if self.used + len(flat) > len(self.pool):
            self.pool = np.concatenate([self.pool[:self.used], np.empty(self.used + 2 * len(flat), np.uint32)])
        self.pool[self.used:self.used + len(flat)] = flat
        at = self.used + np.cumsum(size) - size
        self.used += len(flat)
        words = np.concatenate([self.words, hashed])
        order = np.argsort(words, kind="stable")
        self.words, self.at, self.size = words[order], np.concatenate([self.at, at])[order], np.concatenate([self.size, size])[order]

    def encoded(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each row's followed by ``end``, and the rows' offsets."""
        data, offsets = text_bytes(texts)
        starts, hashed = spaced_words(data, offsets)
        rows = np.searchsorted(starts, offsets)
        distinct, first, number = np.unique(hashed, return_index=True, return_inverse=True)
        for _ in range(2):
            found = np.minimum(np.searchsorted(self.words, distinct), max(len(self.words) - 1, 0))
            new = self.words[found] != distinct if len(self.words) else np.ones(len(distinct), bool)
            if not new.any():
                break
            if len(self.words) + new.sum() > self.most_words:
                self._forget()
                new[:] = True
            edges, raw = np.append(starts, len(data)), data.tobytes()
            self._learn(distinct[new], [raw[edges[i]:edges[i + 1]] for i in first[new]])
        size, at = (self.size[found][number], self.at[found][number]) if len(distinct) else (self.size[:0], self.at[:0])
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.pool[np.arange(ends[-1]) + np.repeat(at - ends[:-1], size)]
        own = ends[rows]
        out = np.insert(ids, own[1:], end)
        offsets = own + np.arange(len(own))
        odd = [i for i, t in enumerate(texts.to_pylist()) if t and _OTHER_SPACE.search(t)] if len(data) and data.max() > 127 or (data < 32).any() else []
        if odd:
            parts = [out[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
            for i in odd:
                parts[i] = np.array([*self._ids(texts[i].as_py(), True), end], np.uint32)
            out, offsets = np.concatenate(parts), np.cumsum([0, *map(len, parts)])
        return out.astype(np.uint32), offsets


_shared: dict[int, WordTokenizer] = {}


def shared_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for all tasks that a worker process runs with the same definition."""
    key = hash(definition)
    if key not in _shared:
        _shared.clear()
        _shared[key] = WordTokenizer(definition)
    return _shared[key]


def token_pieces(
    docs: DataFrame, tokenizer: str, *, capacity: int = 2048, end: int = 0, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Rows (doc_id, piece, start, length, ids): each text's token ids, then ``end``, cut to
    pieces of at most ``capacity`` ids.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file, read by the caller's process
    alone. ``ids`` holds unsigned little-endian 32-bit numbers. Only texts longer than
    ``capacity`` are cut, and only their first piece may be shorter. A null text is empty and has
    the one id ``end``. The names of special tokens inside a text give these tokens' ids, as the
    tokenizer file says. Other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared_tokenizer(definition.value)
        for part in slices(batches, "text", 1 << 20):
            ids, offsets = own.encoded(part.column("text"), end)
            total = np.diff(offsets)
            pieces = -(-total // capacity)
            row = np.repeat(np.arange(part.num_rows), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = total - (pieces - 1) * capacity
            start = np.where(piece > 0, first[row] + (piece - 1) * capacity, 0)
            length = np.where(piece > 0, capacity, first[row])
            edges = pa.array(4 * np.append(offsets[:-1][row] + start, len(ids)), pa.int32())
            packed = pa.Array.from_buffers(pa.binary(), len(row), [None, edges.buffers()[1], pa.py_buffer(ids.astype("<u4"))])
            yield pa.record_batch([
                part.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), packed,
            ], ["doc_id", "piece", "start", "length", "ids"])

    return (
        docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
        .mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")
    )
