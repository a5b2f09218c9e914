"""Repairs of made-up conversations against a plain search over all edits."""

import itertools
import random

from pacebook.llm.queries import repair_digests
from pacebook.llm.repair import cheapest_edits, repaired_conversations

NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})


def _plain(turns):
    """Least (cost, audit) by keeping the best whole audit for each state, turn by turn."""
    def better(table, state, found):
        if state not in table or found < table[state]:
            table[state] = found
            return True
        return False

    def with_insertions(table):
        while any([better(table, NEXT[s][r], (c + 5, a + "I")) for s, (c, a) in list(table.items()) for r in "ua" if r in NEXT[s]]):
            pass
        return table

    table = with_insertions({0: (0, "")})
    for turn in turns:
        after = {}
        for state, (cost, audit) in table.items():
            better(after, state, (cost + 2, audit + "D"))
            if turn != "x":
                cost += 5 * turn.isupper()
                for role, next_state in NEXT[state].items():
                    if role == turn.lower():
                        better(after, next_state, (cost, audit + "K"))
                    if role != "s":
                        better(after, next_state, (cost + 1, audit + "R"))
        table = with_insertions(after)
    return min(table[s] for s in (0, 3) if s in table)


def test_edits_are_the_cheapest_and_first():
    random.seed(2)
    cases = ["".join(t) for n in range(5) for t in itertools.product("suaoxSUA", repeat=n)]
    cases += ["".join(random.choices("suaoxSUAuauaua", k=random.randrange(5, 70))) for _ in range(500)]
    for turns in cases:
        assert cheapest_edits(turns) == _plain(turns), turns


def test_long_conversations():
    assert cheapest_edits("ua" * 20_000 + "x" + "ua" * 20_000) == (2, "K" * 40_000 + "D" + "K" * 40_000)


SCHEMA = "conv_id long, turn long, role string, text string, n int, code string, plan string"


def _rows(spark, turns):
    return spark.createDataFrame([(*t, 0, "", "") for t in turns], SCHEMA)


def test_faults_and_repairs(spark):
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello. "), (1, 2, "assistant", "Hello. "),
        (1, 5, "user", " \t\n"), (1, 6, "assistant", "cut off"),
        (2, None, "assistant", "One."), (2, 3, "user", "Two?"),
        (3, 0, None, None), (None, None, "user", "Alone."), (None, None, "tool", "More."),
    ]
    got = {r.conv_id: r for r in repaired_conversations(_rows(spark, turns), _rows(spark, [*turns, (9, 0, None, None)])).collect()}
    seen = {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in got.items()}
    assert seen == {
        1: (2, 1, 1, 1, 1, 6, "KKKDDD"), 2: (0, 0, 0, 0, 0, 2, "RR"), 3: (0, 1, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 1, 2, "RR"), 9: (0, 0, 0, 0, 0, 0, ""),
    }
    assert [tuple(t) for t in got[1].repaired] == [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello. ")]
    assert [tuple(t) for t in got[2].repaired] == [("user", "One."), ("assistant", "Two?")]
    assert got[9].repaired == [] and got[3].repaired == []


def test_inserted_turns_are_empty(spark):
    long = [(1, i, "ua"[i % 2] + "x", f"{i}.") for i in range(5)] + [(1, 5, "ux", "5."), (1, 6, "ax", "6.")]
    row = repaired_conversations(_rows(spark, long)).first()
    assert (row.cost, row.audit) == _plain("uauauua")


def test_empty_tables_and_digests(spark):
    from hashlib import sha256

    assert repaired_conversations(_rows(spark, [])).count() == 0
    turns = _rows(spark, [(1, 0, "user", "A."), (1, 1, "assistant", "B."), (2, 0, "user", "")])
    got = {r.conv_id: r.repaired_sha256 for r in repair_digests(turns, turns).collect()}
    assert got == {1: sha256(b"user:A.\nassistant:B.").hexdigest(), 2: sha256(b"").hexdigest()}
