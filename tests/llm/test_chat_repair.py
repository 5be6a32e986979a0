"""Cheapest repairs against a search over all edits.  All turns here are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

from pyspark.sql import functions as F

from thali.llm import chat_repair


def _all_repairs(turns, budget, roles="", cost=0, audit=""):
    if cost > budget:
        return
    if not turns and re.fullmatch("(s?(ua)+)?", roles):
        yield cost, audit
    for role in "ua":
        yield from _all_repairs(turns, budget, roles + role, cost + 2, audit + "I")
    if turns:
        turn, rest = turns[0], turns[1:]
        yield from _all_repairs(rest, budget, roles, cost + 3, audit + "D")
        if not turn.endswith("x"):
            cost += turn.endswith("t")
            yield from _all_repairs(rest, budget, roles + turn[0], cost, audit + "K")
            for role in "ua":
                yield from _all_repairs(rest, budget, roles + role, cost + 2, audit + "R")


def test_repairs_are_the_cheapest():
    kinds = [role + fault for role in "sua-" for fault in ("", "x", "t")]
    for size in range(3):
        for turns in itertools.product(kinds, repeat=size):
            assert chat_repair.cheapest_repair(list(turns)) == min(_all_repairs(turns, 3 * size)), turns
    rng = random.Random(12)
    for _ in range(250):
        turns = rng.choices(kinds + ["u", "a"] * 4, k=rng.randint(3, 5))
        cost, audit = chat_repair.cheapest_repair(turns)
        assert (cost, audit) == min(_all_repairs(turns, cost)), turns


def test_long_conversations():
    assert chat_repair.cheapest_repair(["u", "a"] * 50_000) == (0, "K" * 100_000)
    cost, audit = chat_repair.cheapest_repair(["s", "ut"] * 20_000)
    assert cost == 60_000 and audit == "KK" + "RK" * 19_998 + "RD"


ROWS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 3, "user", "Why?"), (1, 4, "assistant", "Because"),
    (1, 5, "user", "Thanks!"), (2, 7, "assistant", "Hello."), (3, None, None, None), (3, None, "user", " \n"),
    (4, 1, "user", "Hi."), (4, 1, "user", "Hi."), (4, 2, "assistant", "Hi.\t"), (None, 1, "tool", "ran."), (None, 9, "user", "ok."),
]
REPORTS = {
    1: (1, 0, 1, 1, 1, 6, "KKDKKI"), 2: (0, 0, 0, 0, 0, 2, "IK"), 3: (0, 2, 0, 0, 1, 6, "DD"), 4: (0, 0, 1, 0, 1, 3, "KDK"),
    None: (7, 0, 0, 0, 1, 4, "RR"),
}


def test_reports_and_repaired_turns(spark):
    turns = spark.createDataFrame([(*r, "x") for r in ROWS], "conv_id long, turn long, role string, text string, part string")
    reports = chat_repair.examine_conversations(turns).checkpoint()
    assert {r[0]: tuple(r[1:]) for r in reports.collect()} == REPORTS
    left = [tuple(r) for r in chat_repair.repair_conversations(turns, reports).collect()]
    assert [r[1:] for r in left if r[0] == 2] == [(0, "user", ""), (1, "assistant", "Hello.")]
    assert [r[1:] for r in left if r[0] == 4] == [(0, "user", "Hi."), (1, "assistant", "Hi.\t")]
    assert [r[1:] for r in left if r[0] is None] == [(0, "user", "ran."), (1, "assistant", "ok.")]
    assert not [r for r in left if r[0] == 3]
    empty = turns.where(F.lit(False))
    assert chat_repair.examine_conversations(empty).count() == 0
    assert chat_repair.repair_conversations(empty, reports.where(F.lit(False))).count() == 0
