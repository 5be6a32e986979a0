"""Repairing the structure of conversations at the least cost.

A well-formed conversation may start with a system turn and then alternates
between user and assistant, ending with the assistant.  Logged ones have blank,
repeated or cut-off turns, gaps and wrong roles.  Turns can be kept, given
another role or deleted, and empty turns inserted, each at a cost.

The cheapest repair is a lightest derivation.  An item is the rest of a
conversation from some turn on, given the role that stands before it.  An edit
deduces an item from two others: a later rest, already repaired, and the turn
before that.  Items leave the agenda lightest first, and no deduction is lighter
than what it is made from, so an item is final when it leaves, and the search
ends with the item that covers the whole conversation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from heapq import heappop, heappush
from itertools import batched, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.llm.shared import BLANKS

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
CUT_OFF_COST = 1

# Roles by their initials: what may follow each, "" being the start; only users and assistants can be made up.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
PRECEDES = {role: [last for last, roles in FOLLOWS.items() if role in roles] for role in FOLLOWS}
MADE_UP = {"u": "user", "a": "assistant"}
PLACE = {last: k for k, last in enumerate(FOLLOWS)}

REPORT = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in (
    "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])
TURNS = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def _made_up(last: str) -> str:
    """The role, other than system, that may follow ``last``."""
    return FOLLOWS[last][-1]


def cheapest_repair(turns: list[str]) -> tuple[int, str]:
    """The least cost of repairing ``turns``, and the initials of its edits in order.

    Each turn is the initial of its role, or "-" for roles that have no place,
    followed by "x" if it must go or "t" if it is cut off.  Of equally cheap
    repairs the one whose initials come first in ASCII order wins.  Weights are
    ordered by cost, then by turns covered, then by edits.  Repairs of one item
    that cost the same start with different edits, so only those are compared.
    """
    n = len(turns)
    edit_of = bytearray(len(PLACE) * (n + 1))  # the first edit of each final item
    agenda = [(0, 0, ".", ""), (0, 0, ".", "a")]
    while not edit_of[0]:
        cost, covered, edit, last = heappop(agenda)
        item = len(PLACE) * (n - covered) + PLACE[last]
        if edit_of[item]:
            continue
        edit_of[item] = ord(edit)
        # turns that end in the role ``last`` lead here
        if last in MADE_UP:
            for before in PRECEDES[last]:
                heappush(agenda, (cost + COSTS[INSERT], covered, INSERT, before))
        if covered < n:
            turn = turns[n - covered - 1]
            heappush(agenda, (cost + COSTS[DELETE], covered + 1, DELETE, last))
            if not turn.endswith("x"):
                stays = cost + CUT_OFF_COST * turn.endswith("t")
                edit = KEEP if turn[0] == last else REROLE
                if edit == KEEP or last in MADE_UP:
                    for before in PRECEDES[last]:
                        heappush(agenda, (stays + COSTS[edit], covered + 1, edit, before))

    edits, at, last = [], 0, ""
    while (edit := chr(edit_of[len(PLACE) * at + PLACE[last]])) != ".":
        edits.append(edit)
        if edit != DELETE:
            last = turns[at][0] if edit == KEEP else _made_up(last)
        at += edit != INSERT
    return cost, "".join(edits)


def examine(turns: Iterable[tuple[int | None, str, str]]) -> tuple:
    """Faults and cheapest repair of one conversation's (turn, role, text), as in ``REPORT``."""
    codes, counts, seen = [], {"blank": 0, "duplicate": 0, "truncated": 0}, set()
    low, high, distinct, last_turn = None, None, 0, None
    for turn, role, text in turns:
        said = text.rstrip(BLANKS)
        key = blake2b(f"{len(role)} {role}{text}".encode("utf-8", "replace"), digest_size=16).digest()
        fault = "blank" if not said else "duplicate" if key in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add(key)
        if fault:
            counts[fault] += 1
        initial = role[:1] if role[:1] in FOLLOWS and role else "-"
        codes.append(initial + {None: "", "truncated": "t"}.get(fault, "x"))
        if turn is not None:
            low, high = turn if low is None else low, turn
            distinct += turn != last_turn
            last_turn = turn
    gaps = 0 if low is None else high - low + 1 - distinct
    illegal = sum(b[0] not in FOLLOWS.get(a[0], "") for a, b in pairwise(codes))
    return (gaps, *counts.values(), illegal, *cheapest_repair(codes))


def _in_order(turns: DataFrame, *first: str) -> DataFrame:
    """Conversations kept together, each one's rows in the order of their turns."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, "turn", "role", "text")


def _turns(turns: DataFrame) -> DataFrame:
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, key=itemgetter(0))


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, 1000):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def examine_conversations(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns`` (conv_id, turn, role, text), and its cheapest repair.

    ``gaps`` counts the turn numbers missing between the first and the last one.
    A turn has one fault at most: ``blank``, or ``duplicate`` if its role and
    text occurred before, or ``truncated`` if it doesn't end in a full stop,
    exclamation or question mark.  ``illegal`` counts neighbours whose roles
    can't follow each other.  ``audit`` has one letter for each edit: K(eep),
    R(erole), D(elete), I(nsert).  Null roles and texts are empty; rows without
    a turn number come first, rows with equal ones are ordered by role and text.
    Rows without a conv_id form one conversation.  Of a conversation, only a few
    bytes a turn are held at a time.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(((conv, *examine(row[1:] for row in rows)) for conv, rows in _conversations(batches)), REPORT)

    return _in_order(_turns(turns)).mapInArrow(work, _ddl(REPORT))


def repair_conversations(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """The turns (conv_id, place, role, text) that are left of ``turns`` after the edits in ``reports``.

    ``reports`` has the conv_id and audit of every conversation; store it first,
    or it is worked out again.  ``place`` counts from 0, and inserted turns have
    an empty text.  The rows come conversation by conversation, in order.  The
    audit travels ahead of its turns, so a long conversation needn't be held.
    """
    def edited(rows: Iterator[tuple]) -> Iterator[tuple[str, str]]:
        audit, last = next(rows)[-1], ""
        for edit in audit:
            _, _, _, role, text = (None, None, None, "", "") if edit == INSERT else next(rows)
            if edit in (INSERT, REROLE):
                role = MADE_UP[_made_up(last)]
            if edit != DELETE:
                last = role[0]
                yield role, text

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(((conv, place, *turn) for conv, rows in _conversations(batches)
                         for place, turn in enumerate(edited(rows))), TURNS)

    audits = reports.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"),
                            F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = _turns(turns).select("conv_id", F.lit(1).alias("part"), "turn", "role", "text")
    return _in_order(audits.unionByName(rows), "part").mapInArrow(work, _ddl(TURNS))


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'string'}" for f in schema)
