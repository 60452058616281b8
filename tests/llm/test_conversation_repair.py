"""Conversation repair against all possible edits of short conversations, made up for the test."""

import hashlib
import random
import re
from itertools import product

import pytest

from arbor.llm import conversation_repair as C

REGULAR = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, extra int"


def every_repair(turns: bytes, most_inserts: int = 3):
    """(cost, letters) of every edit sequence that gives a regular conversation."""
    def go(i, roles, letters, cost, inserts):
        if i == len(turns) and REGULAR.fullmatch(roles):
            yield cost, letters
        if inserts < most_inserts:
            for role in "ua":
                yield from go(i, roles + role, letters + "I", cost + 5, inserts + 1)
        if i < len(turns):
            fault, own = turns[i] % 4, " sua"[turns[i] // 4]
            yield from go(i + 1, roles, letters + "D", cost + 2, inserts)
            if fault in (C.SOUND, C.TRUNCATED):
                more = 5 if fault == C.TRUNCATED else 0
                yield from go(i + 1, roles + own, letters + "K", cost + more, inserts)
                for role in "ua":
                    yield from go(i + 1, roles + role, letters + "R", cost + more + 1, inserts)

    return go(0, "", "", 0, 0)


def test_cheapest_edits_equal_brute_force():
    rng = random.Random(5)
    cases = [bytes(c) for n in (0, 1, 2) for c in product(range(16), repeat=n)]
    cases += [bytes(rng.choices(range(16), k=rng.randint(3, 4))) for _ in range(120)]
    for turns in cases:
        assert C.cheapest_edits(turns) == min(every_repair(turns)), turns


def test_checkpoints_do_not_change_the_repair(monkeypatch):
    turns = bytes(random.Random(6).choices(range(16), k=500))
    expected = C.cheapest_edits(turns)
    monkeypatch.setattr(C, "isqrt", lambda n: n)  # one block: every vector is held
    assert C.cheapest_edits(turns) == expected


def test_report_of_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Hi.", 1), (1, 1, "assistant", "Hello!", 1),
        # A gap, a repeated turn and one without its end.
        (2, 0, "user", "One.", 1), (2, 0, "user", "One.", 1), (2, 3, "assistant", "Two", 1),
        # Nulls: no role, no text, no turn number.
        (3, None, None, "Three.", 1), (3, 1, "user", None, 1),
        (4, 0, "system", "Be kind.", 1), (4, 1, "user", "x" * 200_000 + "?", 1), (4, 2, "user", "And?", 1),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(i,) for i in (1, 1, 2, 3, 4, 5)], "conv_id long")
    found = {r["conv_id"]: r.asDict() for r in C.repair_report(turns, ids).collect()}

    def sha(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    def row(i, gaps, blank, duplicate, truncated, illegal, cost, audit, *lines):
        return dict(conv_id=i, gaps=gaps, blank=blank, duplicate=duplicate, truncated=truncated, illegal=illegal,
                    cost=cost, audit=audit, repaired_sha256=sha(*lines))

    assert found == {
        1: row(1, 0, 0, 0, 0, 0, 0, "KK", "user:Hi.", "assistant:Hello!"),
        2: row(2, 2, 0, 1, 1, 1, 4 + 2, "DDD") | {"cost": 6},
        3: row(3, 0, 1, 0, 0, 1, 4, "DD"),
        4: row(4, 0, 0, 0, 0, 1, 1, "KKR", "system:Be kind.", "user:" + "x" * 200_000 + "?", "assistant:And?"),
        5: row(5, 0, 0, 0, 0, 0, 0, ""),
    }


def test_repaired_turns_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 0, "assistant", "Late.", 1), (1, 1, "user", "Now?", 1), (1, 2, "tool", "Yes.", 1)], SCHEMA)
    plans = C.plan_repairs(turns)
    assert plans.first()["audit"] == "DKR"
    repaired = [tuple(r) for r in C.repaired_turns(turns, plans).collect()]
    assert repaired == [(1, 0, "K", "user", "Now?"), (1, 1, "R", "assistant", "Yes.")]
    assert C.repair_report(turns.limit(0), turns.limit(0).select("conv_id")).collect() == []


@pytest.mark.parametrize("text, fault", [("", C.BLANK), (" \n", C.BLANK), (" ", C.TRUNCATED), ("a. \t\n", C.SOUND), ("a. ", C.TRUNCATED)])
def test_only_ascii_space_is_blank(spark, text, fault):
    plan = C.plan_repairs(spark.createDataFrame([(1, 0, "user", text, 1)], SCHEMA)).first()
    assert [plan["blank"], plan["truncated"]] == [int(fault == C.BLANK), int(fault == C.TRUNCATED)]
