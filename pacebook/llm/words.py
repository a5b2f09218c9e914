"""Vectorised hashing of words and word shingles over the UTF-8 bytes of whole texts.

A word is a run of bytes other than space and the controls tab to carriage return; A-Z count
as a-z. Words and shingles are known by 64-bit hashes, which are the same in every task.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEPARATORS = (9, 10, 11, 12, 13, 32)
_random = np.random.Generator(np.random.PCG64(20240901))


def _odd(n: int) -> np.ndarray:
    return _random.integers(0, 2**64, n, dtype=np.uint64) | np.uint64(1)


_ANY_BYTE = _odd(256)
_BYTE = _ANY_BYTE.copy()
_BYTE[65:91] = _BYTE[97:123]
_BYTE[list(SEPARATORS)] = 0
_PLACE = _odd(1 << 12)
_STEP = _odd(16)
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SEPARATORS)] = False


#: Bits of a shingle's hash that sets keep; the rest hold the row while a batch is sorted.
SET_BITS = 50
MOST_ROWS = 1 << (64 - SET_BITS)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def release_memory() -> None:
    """Give freed memory back to the system.

    Python workers live as long as their executor, and would keep what their largest task once took.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about ``most`` bytes of text, or one row, and no more rows than
    ``shingle_sets`` takes."""
    for batch in batches:
        ends = np.cumsum(_lengths(batch.column(column)))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, min(start + MOST_ROWS, int(np.searchsorted(ends, before + most, "right"))))
            yield batch.slice(start, stop - start)
            start = stop
    release_memory()


def _lengths(texts: pa.Array) -> np.ndarray:
    import pyarrow.compute as pc

    return pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column in one array, and the offsets of its rows; null is empty."""
    sizes = _lengths(texts)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, at, data = texts.buffers()
    first = int(np.frombuffer(at, np.int64 if wide else np.int32)[texts.offset]) if len(texts) else 0
    n = int(offsets[-1])
    return (np.frombuffer(data, np.uint8)[first:first + n] if n else np.zeros(0, np.uint8)), offsets


def _hashed_runs(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of the values from each start up to the next one or the end."""
    edges = np.append(starts, len(values))
    place = np.arange(edges[0], edges[-1], dtype=np.int32) - np.repeat(starts.astype(np.int32), np.diff(edges))
    return mix(np.add.reduceat(values[edges[0]:] * _PLACE[place & 4095], starts - starts[0]))


def spaced_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts together with the white space before it, and an exact-case hash of it.

    White space at the end of a row is a piece of its own.
    """
    inside = _IS_WORD[data]
    begins = np.zeros(len(data), bool)
    begins[1:] = inside[:-1] & ~inside[1:]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins)
    return starts, _hashed_runs(_ANY_BYTE[data], starts) if len(starts) else np.zeros(0, np.uint64)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and the offsets of the rows among the words."""
    inside = _IS_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] |= inside[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return _hashed_runs(_BYTE[data], starts), np.searchsorted(starts, offsets)


def shingle_hashes(texts: pa.Array, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``words`` words in order, and the offsets of the rows among them.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    hashed, rows = word_hashes(*text_bytes(texts))
    counts = np.diff(rows)
    sums = np.zeros(len(hashed), np.uint64)
    for k in range(words):
        sums[:len(hashed) - k] += hashed[k:] * _STEP[k]
    short = np.flatnonzero((counts > 0) & (counts < words))
    for row in short:
        own = hashed[rows[row]:rows[row + 1]]
        sums[rows[row]] = (own * _STEP[:len(own)]).sum(dtype=np.uint64)
    made = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    ends = np.concatenate([[0], np.cumsum(made)])
    keep = np.arange(ends[-1]) + np.repeat(rows[:-1] - ends[:-1], made)
    return mix(sums[keep]), ends


def shingle_sets(texts: pa.Array, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every row in rising order, as 50-bit hashes, and the rows' offsets.

    Takes at most 16,384 rows at once.
    """
    hashed, ends = shingle_hashes(texts, words)
    if len(texts) > MOST_ROWS:
        raise ValueError("too many rows at once")
    row = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(ends))
    keyed = np.sort((row << np.uint64(SET_BITS)) | (hashed >> np.uint64(64 - SET_BITS)))
    if len(keyed):
        keyed = keyed[np.concatenate([[True], keyed[1:] != keyed[:-1]])]
    offsets = np.searchsorted(keyed, np.arange(len(texts), dtype=np.uint64) << np.uint64(SET_BITS))
    return keyed & np.uint64((1 << SET_BITS) - 1), np.append(offsets, len(keyed))
