"""Format conversations as training text with a loss mask, and read them back.

A turn is written as ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a line break. Control strings
inside texts get a backslash after their opening bracket, one more than they had, so that no text
can end a turn and reading restores every text exactly.

Whole record batches are assembled at once: the lengths of all segments give their offsets by a
running sum, and one scatter copies headers and contents into a preallocated buffer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pacebook.llm.groups import smaller_groups
from pacebook.llm.words import text_bytes

START, BREAK, END = b"<|im_start|>", b"\n", b"<|im_end|>\n"
#: What makes a control string after ``<`` or ``[``: this template's own and other common ones.
CONTROL = r"\||/?s>|/?SYS>>|/?INST\]"
_ESCAPED = re.compile(rf"([<\[]\\*)\\(?={CONTROL})")


def escaped(text: Column) -> Column:
    """``text`` with one more backslash inside each control string; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), rf"([<\[]\\*+)(?={CONTROL})", r"$1\\")


def unescaped(text: str) -> str:
    """What :func:`escaped` was given."""
    return _ESCAPED.sub(r"\1", text)


def _escaped_role(role: Column) -> Column:
    return F.replace(F.replace(escaped(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) pairs of a formatted conversation."""
    turns = []
    for turn in formatted.split(END.decode())[:-1]:
        role, _, text = turn.removeprefix(START.decode()).partition("\n")
        turns.append((unescaped(role.replace("%0A", "\n").replace("%25", "%")), unescaped(text)))
    return turns


def read_masked(formatted: str, starts: list[int], ends: list[int]) -> list[str]:
    """The texts under the loss mask, as they were before formatting."""
    return [unescaped(formatted[a:b]) for a, b in zip(starts, ends)]


def _assemble(ids: pa.Array, roles: pa.Array, texts: pa.Array, masked: np.ndarray) -> pa.RecordBatch:
    """One row per conversation from rows that are sorted by conversation and turn."""
    fixed = [np.frombuffer(x, np.uint8) for x in (START, BREAK, END)]
    role, role_at = text_bytes(roles)
    text, text_at = text_bytes(texts)
    source = np.concatenate([*fixed, role, text])
    n, at = len(ids), np.cumsum([0, *map(len, fixed)])
    lengths, origins = np.empty((n, 5), np.int64), np.empty((n, 5), np.int64)
    for k, (size, begin) in enumerate((
        (len(START), at[0]), (np.diff(role_at), at[3] + role_at[:-1]), (len(BREAK), at[1]),
        (np.diff(text_at), at[3] + len(role) + text_at[:-1]), (len(END), at[2]),
    )):
        lengths[:, k], origins[:, k] = size, begin
    lengths, origins = lengths.ravel(), origins.ravel()
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    out = np.empty(offsets[-1], np.uint8)
    out[:] = source[np.arange(offsets[-1]) + np.repeat(origins - offsets[:-1], lengths)]

    key = ids.fill_null(0).to_numpy(zero_copy_only=False)
    null = ids.is_null().to_numpy(zero_copy_only=False)
    first = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (null[1:] != null[:-1])]))
    begins = offsets[0::5][first]
    characters = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])
    conversation = np.searchsorted(first, np.arange(n), "right") - 1
    own = characters[begins][conversation]
    spans = [pa.array((characters[offsets[k:5 * n + 1:5][:n]] - own)[masked], pa.int64()) for k in (3, 4)]
    counts = np.concatenate([[0], np.cumsum(np.bincount(conversation[masked], minlength=len(first)))])
    lists = [pa.ListArray.from_arrays(pa.array(counts, pa.int32()), s) for s in spans]
    ends = pa.array(np.append(begins, offsets[-1]), pa.int32())
    formatted = pa.StringArray.from_buffers(len(first), ends.buffers()[1], pa.py_buffer(out))
    return pa.record_batch([ids.take(pa.array(first)), formatted, *lists], ["conv_id", "formatted", "loss_starts", "loss_ends"])


def formatted_conversations(
    turns: DataFrame, *, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    learned_role: str = "assistant",
) -> DataFrame:
    """Rows (conv_id, formatted, loss_starts, loss_ends), one per conversation.

    The loss mask covers the texts of ``learned_role``: characters from each start up to its end.
    Turns that repeat a number are all kept, ordered by role and text. A null role or text is
    empty; rows with a null id form one conversation. Other columns are ignored.
    """
    rows = turns.select(
        F.col(conv_id).cast("long").alias("id"), F.col(turn).alias("turn"),
        (F.coalesce(F.col(role), F.lit("")) == learned_role).alias("masked"),
        _escaped_role(F.col(role)).alias("role"), escaped(F.col(text)).alias("text"),
    )

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in smaller_groups(batches, "group", "text"):
            _, ids, roles, texts, masked = batch.columns
            yield _assemble(ids, roles, texts, masked.to_numpy(zero_copy_only=False))

    return (
        rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text")
        .select(F.coalesce("id", F.lit(-(2**63))).alias("group"), "id", "role", "text", "masked")
        .mapInArrow(assemble, "conv_id long, formatted string, loss_starts array<long>, loss_ends array<long>")
    )
