"""Folding made-up event logs and reading rendered conversations back."""

from __future__ import annotations

import random

from hypothesis import given
from hypothesis import strategies as st

from thali.llm import chat

SCHEMA = "conv_id long, seq long, turn long, kind string, role string, text string, formatted string"

pieces = st.lists(st.sampled_from([*chat.CONTROL, chat.ESCAPE, "0", "1", "<", "|", "[", "\n", "a", "é😀", "\\"])).map("".join)


@given(st.lists(st.tuples(pieces, pieces)))
def test_rendering_is_reversible(messages):
    formatted, starts, ends = chat.render(messages)
    assert chat.parse(formatted) == messages
    assert [chat.unescape(formatted[a:b]) for a, b in zip(starts, ends)] == [t for r, t in messages if r == "assistant"]
    assert formatted.count(chat.OPEN) == formatted.count(chat.CLOSE) == len(messages)
    assert "</s>" not in formatted and "[INST]" not in formatted


def test_log_is_folded_in_sequence(spark):
    # made-up log: a streamed reply, an edit, a regenerated reply, an event sent twice, odd rows
    log = [(1, 1, 1, "message", "user", "helo"), (1, 2, 1, "edit", None, "hello"), (1, 3, 2, "message", "assistant", None),
           (1, 4, 2, "delta", None, "no"), (1, 5, 2, "regenerate", None, None), (1, 6, 2, "delta", None, "he"),
           (1, 7, 2, "delta", None, "y"), (1, 7, 2, "delta", None, "y"), (1, 8, 3, "ping", None, "?"),
           (2, 1, 1, "message", None, "x" * 10**6), (None, 1, 1, "message", "user", "lost"), (2, None, 1, "edit", "user", "lost")]
    random.Random(0).shuffle(log)
    events = spark.createDataFrame([(*row, "clash") for row in log], SCHEMA)
    found = {(r["conv_id"], r["turn"]): (r["role"], r["text"]) for r in chat.fold_events(events).collect()}
    assert found == {(1, 1): ("user", "hello"), (1, 2): ("assistant", "hey"), (2, 1): ("", "x" * 10**6)}
    rendered = {r["conv_id"]: r for r in chat.format_conversations(events).collect()}
    assert chat.parse(rendered[1]["formatted"]) == [("user", "hello"), ("assistant", "hey")]
    assert chat.format_conversations(events.limit(0)).count() == 0
