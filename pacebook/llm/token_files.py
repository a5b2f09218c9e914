"""Token ids in compact binary files that a training job can read from any place.

A file holds the ids of whole texts in rising order of their ids, coded by Simple-8b: a 64-bit word
starts with a selector of four bits and packs as many values as fit into the other 60, each with
the same number of bits. Selectors 0 and 1 are an escape: they carry the high and the low half of a
value of more than 60 bits. Values are coded in blocks of 1024, and the file says where each block
starts, so blocks can be coded and decoded many at once, and read alone.

Layout, all numbers little-endian and of 64 bits: ``MAGIC``, the words of all blocks, the first
word of every block, the id and the number of values of every text, then the numbers of words, blocks, texts
and values, and ``MAGIC`` again.

Each task writes files under names of its own. The table ``index`` beside them, which Spark commits
as a whole, names those that count, so what lost or repeated tasks left behind is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pacebook.llm.tables import kept
from pacebook.llm.tokens import shared_tokenizer
from pacebook.llm.words import slices
from pacebook.sources.tables import is_committed

MAGIC = b"S8BTOKEN"
#: Values in a block.
BLOCK = 1024
#: Bits of each value under the selectors from 2 on; 60 bits hold as many values as fit.
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
COUNTS = 60 // WIDTHS
_ESCAPED = len(WIDTHS)
_PER_CHOICE = np.append(COUNTS, 1)
#: Stands for a null text id, which sorts first.
NO_ID = -(2**63)


def encoded_blocks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of all blocks of unsigned 64-bit ``values``, and how many words each block has."""
    blocks = -(-len(values) // BLOCK)
    if not blocks:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    padded = np.zeros((blocks, BLOCK + 60), np.uint64)
    full = np.zeros(blocks * BLOCK, np.uint64)
    full[:len(values)] = values
    padded[:, :BLOCK] = full.reshape(blocks, BLOCK)

    # The narrowest width for each value, then for each run from a place on: the longest run that fits.
    needed = np.searchsorted(np.uint64(1) << WIDTHS.astype(np.uint64), padded.ravel(), "right").astype(np.uint8).reshape(padded.shape)
    choice, widest = np.full((blocks, BLOCK), _ESCAPED, np.uint8), needed[:, :BLOCK].copy()
    for count in range(1, 61):
        if count > 1:
            np.maximum(widest, needed[:, count - 1:count - 1 + BLOCK], out=widest)
        for width in np.flatnonzero(COUNTS == count):
            choice[widest <= width] = width

    # Step through all blocks at once.
    at, last = np.zeros(blocks, np.int64), np.full(blocks, BLOCK)
    last[-1] = len(values) - BLOCK * (blocks - 1)
    block, steps = np.arange(blocks), []
    while len(block):
        chosen = choice[block, at]
        steps.append((block, at, chosen))
        at = at + _PER_CHOICE[chosen]
        going = at < last[block]
        block, at = block[going], at[going]
    block, at, chosen = (np.concatenate(x) for x in zip(*steps))
    order = np.argsort(block, kind="stable")
    block, at, chosen = block[order], at[order], chosen[order]

    words = 1 + (chosen == _ESCAPED)
    place = np.cumsum(words) - words
    out = np.zeros(int(words.sum()), np.uint64)
    for k, (width, count) in enumerate(zip(WIDTHS, COUNTS)):
        own = np.flatnonzero(chosen == k)
        if len(own):
            packed = padded[block[own, None], at[own, None] + np.arange(count)] << (np.arange(count) * width).astype(np.uint64)
            out[place[own]] = np.bitwise_or.reduce(packed, axis=1) | np.uint64((k + 2) << 60)
    own = np.flatnonzero(chosen == _ESCAPED)
    value = padded[block[own], at[own]]
    out[place[own]] = value >> np.uint64(32)
    out[place[own] + 1] = (value & np.uint64(0xFFFFFFFF)) | np.uint64(1 << 60)
    return out, np.bincount(block, words, blocks).astype(np.int64)


def decoded_blocks(words: np.ndarray, per_block: np.ndarray, last: int = BLOCK) -> np.ndarray:
    """What :func:`encoded_blocks` was given; all blocks are full but the last, which holds ``last`` values."""
    if not len(per_block):
        return np.zeros(0, np.uint64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    held = np.concatenate([[0, 1], COUNTS])[selector]
    before = np.concatenate([[0], np.cumsum(held)])
    starts = before[np.cumsum(per_block) - per_block]
    block = np.repeat(np.arange(len(per_block)), per_block)
    # The last word of a block may hold more than the block has values left.
    at = before[:-1] - starts[block]
    out = np.zeros((len(per_block), BLOCK + 60), np.uint64)
    for k, (width, count) in enumerate(zip(WIDTHS, COUNTS)):
        own = np.flatnonzero(selector == k + 2)
        if len(own):
            values = words[own, None] >> (np.arange(count) * width).astype(np.uint64) & np.uint64((1 << int(width)) - 1)
            out[block[own, None], at[own, None] + np.arange(count)] = values
    low = np.flatnonzero(selector == 1)
    out[block[low], at[low]] = (words[low - 1] << np.uint64(32)) | (words[low] & np.uint64(0xFFFFFFFF))
    return out[:, :BLOCK].ravel()[:BLOCK * (len(per_block) - 1) + last]


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    if "://" not in path:
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(path)


class TokenFileWriter:
    """Writes one file; memory holds one block that isn't full and the numbers of the footer."""

    def __init__(self, path: str):
        system, place = _file_system(path)
        self.file = system.open_output_stream(place)
        self.file.write(MAGIC)
        self.waiting = np.zeros(0, np.uint64)
        self.blocks: list[np.ndarray] = []
        self.ids: list[np.ndarray] = []
        self.sizes: list[np.ndarray] = []
        self.n_values = 0

    def _code(self, values: np.ndarray) -> None:
        words, per_block = encoded_blocks(values)
        self.file.write(words.astype("<u8").tobytes())
        self.blocks.append(per_block)

    def add(self, ids: np.ndarray, sizes: np.ndarray, values: np.ndarray) -> None:
        """Append texts: their ids, how many values each has, and all these values."""
        self.ids.append(ids)
        self.sizes.append(sizes)
        self.n_values += len(values)
        values = np.concatenate([self.waiting, values.astype(np.uint64)])
        full = len(values) // BLOCK * BLOCK
        self._code(values[:full])
        self.waiting = values[full:]

    def close(self) -> tuple[int, int]:
        """Finish the file; returns the numbers of texts and of values."""
        self._code(self.waiting)
        blocks, ids, sizes = (np.concatenate(x).astype("<i8") for x in (self.blocks, self.ids, self.sizes))
        numbers = np.array([blocks.sum(), len(blocks), len(ids), self.n_values], "<i8")
        for part in (np.cumsum(blocks) - blocks, ids, sizes, numbers):
            self.file.write(part.astype("<i8").tobytes())
        self.file.write(MAGIC)
        self.file.close()
        return len(ids), self.n_values


class TokenFile:
    """Reads values of one file from any place on."""

    def __init__(self, path: str):
        system, place = _file_system(path)
        self.file = system.open_input_file(place)
        tail = self.file.size() - 40
        numbers = self._read(tail, 5)
        if numbers[4].tobytes() != MAGIC:
            raise ValueError(f"{path} is not a whole file of token ids")
        n_words, n_blocks, n_texts, self.n_values = map(int, numbers[:4])
        footer = self._read(8 + 8 * n_words, n_blocks + 2 * n_texts)
        self.edges = np.append(footer[:n_blocks], n_words)
        self.ids, self.sizes = footer[n_blocks:n_blocks + n_texts], footer[n_blocks + n_texts:]

    def _read(self, at: int, n: int) -> np.ndarray:
        self.file.seek(at)
        return np.frombuffer(self.file.read(8 * n), "<i8")

    def values(self, start: int, stop: int) -> np.ndarray:
        """The values from number ``start`` up to ``stop``; only their blocks are read."""
        if start >= stop:
            return np.zeros(0, np.uint64)
        first, end = start // BLOCK, -(-stop // BLOCK)
        words = self._read(8 + 8 * int(self.edges[first]), int(self.edges[end] - self.edges[first])).view("<u8")
        last = min(BLOCK, self.n_values - BLOCK * (end - 1))
        return decoded_blocks(words, np.diff(self.edges[first:end + 1]), last)[start - BLOCK * first:stop - BLOCK * first]


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, *, end: int = 2, doc_id: str = "doc_id", text: str = "text", most_values: int = 1 << 28,
) -> None:
    """Write the token ids of every whole text, each followed by ``end``, to a new folder ``path``.

    Texts lie in rising order of ``doc_id`` (null first; equal ids by text), over the files in
    the order of their ``start``. A null text is empty and has the one id ``end``. A file holds
    about ``most_values`` ids at most; texts are never split between files. ``tokenizer`` is the path of a byte-level BPE tokenizer
    file, read by the caller's process alone. ``path`` is a folder or a URI that pyarrow can open from every
    executor. An empty table gives an empty index. Other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    system, place = _file_system(path)
    system.create_dir(place, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, writer, name, first, number = shared_tokenizer(definition.value), None, "", 0, 0

        def finished() -> pa.RecordBatch:
            n_texts, n_values = writer.close()
            return pa.record_batch([pa.array([x]) for x in (name, int(first), number, n_texts, n_values)], ["file", "first_id", "number", "n_texts", "n_values"])

        for part in slices(batches, "text", min(1 << 20, most_values)):
            values, offsets = own.encoded(part.column("text"), end)
            ids = part.column("id").to_numpy()
            if writer is None:
                name, first, number = f"{uuid.uuid4().hex}.s8b", ids[0], number + 1
                writer = TokenFileWriter(f"{path}/{name}")
            writer.add(ids, np.diff(offsets), values)
            if writer.n_values >= most_values:
                yield finished()
                writer = None
        if writer is not None:
            yield finished()

    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text).alias("text"))
    written = kept(
        rows.repartitionByRange("id").sortWithinPartitions("id", "text")
        .mapInArrow(write, "file string, first_id long, number long, n_texts long, n_values long")
    )
    # One row per file. One task writes all texts that share an id, and numbers its files.
    before = Window.orderBy("first_id", "number").rowsBetween(Window.unboundedPreceding, -1)
    written.withColumn("start", F.coalesce(F.sum("n_values").over(before), F.lit(0))).write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows (doc_id, start, n_tokens, ids), one per text in the files of ``path``.

    ``start`` counts the ids of all texts before it; ``ids`` holds unsigned little-endian
    32-bit numbers.
    """
    if not is_committed(spark, f"{path}/index"):
        raise FileNotFoundError(f"{path} holds no completely written token files")
    index = spark.read.parquet(f"{path}/index")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                file = TokenFile(f"{path}/{name}")
                ends, at = np.cumsum(file.sizes), 0
                while at < len(ends):
                    begin = int(ends[at] - file.sizes[at])
                    stop = max(at + 1, int(np.searchsorted(ends, begin + (1 << 20), "right")))
                    values = file.values(begin, int(ends[stop - 1])).astype("<u4")
                    edges = np.append(ends[at:stop] - file.sizes[at:stop], ends[stop - 1]) - begin
                    ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), stop - at, [None, pa.py_buffer(4 * edges), pa.py_buffer(values)])
                    own = file.ids[at:stop]
                    yield pa.record_batch([
                        pa.array(own, mask=own == NO_ID), pa.array(start + begin + edges[:-1]), pa.array(file.sizes[at:stop]), ids.cast(pa.binary()),
                    ], ["doc_id", "start", "n_tokens", "ids"])
                    at = stop

    files = index.select("file", "start").repartition(max(1, index.count()))
    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
