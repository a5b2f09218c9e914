"""Repair conversations whose turns were lost, emptied, repeated, cut off or given the wrong role.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Each turn of the input is kept, given another role or deleted, and empty turns may be
inserted; the cheapest such edits are taken. The edits of a conversation are a path through a
lattice whose nodes say how many turns were read and what role was written last. It is searched from
both ends: a forward and a reverse heap meet half way through the turns, all crossings
of least cost are finished, and of their audits (the initials of the edits) the one that sorts first is taken.

What to do depends only on each turn's role and faults, so Spark finds these, and the search runs
once for every distinct sequence of them that a task meets.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heappop, heappush
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What edits cost. A turn that ends in the middle of a sentence costs CUT_OFF more unless it is deleted.
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: By the role written last (nothing, system, user, assistant): the state after writing a role.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: States in which a conversation may end.
_WHOLE = (0, 3)
#: The role that an inserted turn, or one given another role, must have.
_WANTED = ("u", "u", "a", "u")


class _Step(NamedTuple):
    """One edit and the one next to it, towards the end where the search began."""

    edit: str
    then: _Step | None
    length: int


def _first_forward(one: _Step | None, other: _Step | None) -> _Step | None:
    """The audit that sorts first, of two that lead from the start to one node at one cost.

    Neither begins with the other, so what follows their common beginning decides.
    """
    x, y, after_x, after_y = one, other, "", ""
    while x is not y:
        longer = (x.length if x else 0) - (y.length if y else 0)
        if longer >= 0:
            after_x, x = x.edit, x.then
        if longer <= 0:
            after_y, y = y.edit, y.then
    return other if after_y < after_x else one


def _first_reverse(one: _Step | None, other: _Step | None) -> _Step | None:
    """The audit that sorts first, of two that lead from one node to the end."""
    x, y = one, other
    while x is not y:
        if x is None or y is None:
            return one if x is None else other
        if x.edit != y.edit:
            return one if x.edit < y.edit else other
        x, y = x.then, y.then
    return one


def _letters(step: _Step | None) -> str:
    made = []
    while step is not None:
        made.append(step.edit)
        step = step.then
    return "".join(made)


def _edits(turn: str, state: int) -> list[tuple[str, int, int]]:
    """The edits (initial, next state, cost) of a turn: ``x`` must be deleted, capitals are cut off."""
    found = [("D", state, DELETE)]
    if turn != "x":
        extra = CUT_OFF if turn.isupper() else 0
        if turn.lower() in _NEXT[state]:
            found.append(("K", _NEXT[state][turn.lower()], extra))
        found.append(("R", _NEXT[state][_WANTED[state]], REROLE + extra))
    return found


def cheapest_edits(turns: str) -> tuple[int, str]:
    """The least cost of repairing ``turns`` and its audit.

    Each turn is the initial of its role, or ``o`` for other roles; a capital if it is cut off,
    and ``x`` if it must be deleted.
    """
    middle = len(turns) // 2
    # Nodes are (turns read, state). Edits that read a turn never cost less than nothing, and those
    # that don't always cost something, so nodes leave a heap in order of cost and turns.
    labels: tuple[dict, dict] = ({(0, 0): (0, None)}, {(len(turns), s): (0, None) for s in _WHOLE})
    heaps = ([(0, 0, 0)], [(0, 0, s) for s in _WHOLE])
    done: tuple[set, set] = (set(), set())
    #: The least cost at which each search came to the middle, and that of a whole repair.
    reached = [float("inf"), float("inf")]
    best = float("inf")

    def reach(side: int, node: tuple[int, int], cost: int, edit: str, step: _Step | None) -> None:
        made = _Step(edit, step, (step.length if step else 0) + 1)
        known = labels[side].get(node)
        if known is None or cost < known[0]:
            labels[side][node] = (cost, made)
            heappush(heaps[side], (cost, node[0] if side == 0 else len(turns) - node[0], node[1]))
        elif cost == known[0]:
            labels[side][node] = (cost, (_first_forward if side == 0 else _first_reverse)(known[1], made))

    while heaps[0] or heaps[1]:
        tops = [heap[0][0] if heap else float("inf") for heap in heaps]
        if best < float("inf") and all(tops[side] + reached[1 - side] > best for side in (0, 1)):
            break
        side = 0 if tops[0] <= tops[1] else 1
        cost, away, state = heappop(heaps[side])
        at = away if side == 0 else len(turns) - away
        if (at, state) in done[side]:
            continue
        done[side].add((at, state))
        step = labels[side][at, state][1]
        if side == 0:
            wanted = _NEXT[state][_WANTED[state]]
            reach(0, (at, wanted), cost + INSERT, "I", step)
            if at < middle:
                for edit, after, price in _edits(turns[at], state):
                    reach(0, (at + 1, after), cost + price, edit, step)
        else:
            for before in range(4):
                # Insertions at the middle belong to the forward search.
                if at > middle and _NEXT[before][_WANTED[before]] == state:
                    reach(1, (at, before), cost + INSERT, "I", step)
                if at > middle:
                    for edit, after, price in _edits(turns[at - 1], before):
                        if after == state:
                            reach(1, (at - 1, before), cost + price, edit, step)
        if at == middle:
            reached[side] = min(reached[side], cost)
            if (at, state) in done[1 - side]:
                best = min(best, cost + labels[1 - side][at, state][0])
    crossings = [
        _letters(labels[0][middle, s][1])[::-1] + _letters(labels[1][middle, s][1]) for s in range(4)
        if (middle, s) in done[0] and (middle, s) in done[1] and labels[0][middle, s][0] + labels[1][middle, s][0] == best
    ]
    return int(best), min(crossings)


def _followed(turns: str) -> tuple[int, str, list[int], list[str]]:
    """Cost and audit, and for every repaired turn which one it was (-1: none) and its new role ('': its own)."""
    cost, audit = cheapest_edits(turns)
    at, state, sources, roles = 0, 0, [], []
    for edit in audit:
        if edit in "RI":
            role = _WANTED[state]
            roles.append("user" if role == "u" else "assistant")
        elif edit == "K":
            role = turns[at].lower()
            roles.append("")
        if edit != "D":
            sources.append(-1 if edit == "I" else at)
            state = _NEXT[state][role]
        at += edit != "I"
    return cost, audit, sources, roles


@lru_cache(maxsize=1 << 16)
def _remembered(turns: str) -> tuple[int, str, list[int], list[str]]:
    return _followed(turns)


def _plans(turns: Column) -> Column:
    def plans(turns: pd.Series) -> pd.DataFrame:
        made = [_remembered(t) if len(t) <= 64 else _followed(t) for t in turns]
        return pd.DataFrame(made, columns=["cost", "audit", "sources", "roles"])

    return F.pandas_udf(plans, "cost long, audit string, sources array<int>, roles array<string>")(turns)


def _initial(role: str) -> Column:
    return F.substring(role, 1, 1)


def repaired_conversations(
    turns: DataFrame, conversations: DataFrame | None = None, *, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
) -> DataFrame:
    """Rows (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired), one per conversation.

    Turns are read in order of ``turn``, nulls first, and where it repeats by role and text. A null role or
    text is one space. ``gaps`` counts missing turn numbers. Each turn counts for its first fault:
    ``blank`` without any character but white space, ``duplicate`` of an earlier one, or
    ``truncated`` with no full stop, exclamation or question mark at its end. ``illegal`` counts
    neighbours whose roles don't follow each other. Roles are told apart by their first letter. Blank and duplicate turns are always deleted.
    ``repaired`` lists the (role, text) pairs that are left.

    ``conversations`` may name ids to return even if they have no turns; these get zeros and nothing
    repaired. Rows with a null id form one conversation. A conversation must fit in one row. Other columns are ignored.
    """
    rows = turns.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), F.lit(" ")).alias("role"), F.coalesce(F.col(text), F.lit(" ")).alias("text"),
    )
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    numbered = rows.withColumn("n", F.row_number().over(in_order)).withColumn("before", F.lag(_initial("role")).over(in_order))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("n")) > 1
    last = F.substring(F.rtrim(F.translate("text", "\t\n\x0b\x0c\r", "     ")), -1, 1)
    fault = F.when(last == "", "blank").when(again, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    known = F.when(_initial("role").isin("s", "u", "a"), _initial("role")).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    legal = F.concat("before", _initial("role")).isin("su", "ua", "au")

    found = numbered.withColumn("fault", fault).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")],
        F.count_if(F.col("before").isNotNull() & ~legal).alias("illegal"),
        F.array_sort(F.collect_list(F.struct("n", code.alias("code"), "role", "text"))).alias("turns"),
    ).withColumn("plan", _plans(F.array_join("turns.code", "")))
    repaired = F.transform("plan.sources", lambda source, k: F.struct(
        F.when(F.col("plan.roles")[k] != "", F.col("plan.roles")[k]).otherwise(F.get("turns", source)["role"]).alias("role"),
        F.coalesce(F.get("turns", source)["text"], F.lit("")).alias("text"),
    ))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal"]
    result = found.select("conv_id", *counts, "plan.cost", "plan.audit", repaired.alias("repaired"))
    if conversations is None:
        return result
    ids = conversations.select(F.col(conv_id).alias("id")).distinct()
    return ids.join(result, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).alias(c) for c in (*counts, "cost")],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired", F.array()).alias("repaired"),
    )
