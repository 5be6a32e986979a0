"""Rebuilding conversations from event logs and rendering them for training.

A chat service logs what happened, not how the conversation ended up: replies
arrive as streamed pieces, users edit what they said, replies are generated
anew.  The log of a conversation is folded in sequence order into its final
messages.  Those are rendered with a template that marks turns and escapes
control strings inside texts, so the rendered text can be read back exactly.

Events have conv_id, seq, turn, kind, role and text.  Kinds:

* ``message`` starts a turn with a role and its first text,
* ``delta`` appends a streamed piece,
* ``edit`` replaces the text so far,
* ``regenerate`` discards the text so far; the new one follows as deltas.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|turn|>", "<|end|>"
TRAINED_ROLE = "assistant"
# Control strings of common chat templates; none may appear inside a rendered text.
CONTROL = (OPEN, CLOSE, "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]",
           "<<SYS>>", "<</SYS>>")
# The escape character, what it stands for when followed by each digit, and their pattern.
ESCAPE = "␛"
ESCAPED = {"0": ESCAPE, "1": "<", "2": "[", "3": "\n"}
_UNSAFE = re.compile(f"{ESCAPE}|(?=" + "|".join(map(re.escape, CONTROL)) + ").", re.DOTALL)
_CODES = {char: ESCAPE + digit for digit, char in ESCAPED.items()}
_TURN = re.compile(f"{re.escape(OPEN)}([^\n]*)\n(.*?){re.escape(CLOSE)}\n", re.DOTALL)

MESSAGES = "conv_id long, turn long, role string, text string"
RENDERED = "conv_id long, formatted string, loss_start array<long>, loss_end array<long>"


def escape(text: str) -> str:
    """``text`` with the first character of every control string replaced by a code."""
    return _UNSAFE.sub(lambda m: _CODES[m[0]], text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(f"{ESCAPE}([0-3])", lambda m: ESCAPED[m[1]], text)


def render(messages: list[tuple[str, str]]) -> tuple[str, list[int], list[int]]:
    """The rendered conversation and where (in characters) its trained texts start and end."""
    parts, starts, ends, at = [], [], [], 0
    for role, text in messages:
        head, body = f"{OPEN}{escape(role).replace(chr(10), _CODES[chr(10)])}\n", escape(text)
        if role == TRAINED_ROLE:
            starts.append(at + len(head))
            ends.append(at + len(head) + len(body))
        parts += [head, body, f"{CLOSE}\n"]
        at += len(head) + len(body) + len(CLOSE) + 1
    return "".join(parts), starts, ends


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) of each turn of a rendered conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, turn, role, text) of the logged conversations.

    Logs are partitioned by conversation and sorted by sequence number; each
    task reads its rows once and holds one message at a time, so a
    conversation of any length fits.  Events sent twice (equal conv_id and
    seq) count once.  Null texts and roles are empty; events of unknown kinds
    and events without a conversation or sequence number are ignored.  Turns
    are numbered by ``turn``, so all events of a turn must stand together.
    """
    log = (events.where("conv_id IS NOT NULL AND seq IS NOT NULL")
           .where(F.col("kind").isin("message", "delta", "edit", "regenerate"))
           .select(F.col("conv_id").cast("long"), F.col("seq").cast("long"), F.col("turn").cast("long"),
                   "kind", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
           .repartition("conv_id").sortWithinPartitions("conv_id", "seq"))

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turn, role, pieces, last = None, "", [], None
        for batch in batches:
            done = []
            for conv, seq, number, kind, who, text in batch.itertuples(index=False):
                if (conv, seq) == last:
                    continue
                last = (conv, seq)
                if (conv, number) != turn:
                    if turn is not None:
                        done.append((*turn, role, "".join(pieces)))
                    turn, role, pieces = (conv, number), "", []
                if kind == "message":
                    role, pieces = who, [text]
                elif kind == "delta":
                    pieces.append(text)
                elif kind == "edit":
                    pieces = [text]
                elif kind == "regenerate":
                    pieces = []
            yield pd.DataFrame(done, columns=["conv_id", "turn", "role", "text"])
        if turn is not None:
            yield pd.DataFrame([(*turn, role, "".join(pieces))], columns=["conv_id", "turn", "role", "text"])

    return log.mapInPandas(fold, MESSAGES)


def format_conversations(events: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss_start, loss_end) of every logged conversation.

    ``loss_start`` and ``loss_end`` delimit the characters (code points) a model
    is trained on: the texts of assistant turns.  A conversation's rendered
    text is one value, so one conversation at a time is held in memory.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, messages = None, []
        for batch in batches:
            done = []
            for row in batch.itertuples(index=False):
                if row.conv_id != conv:
                    if conv is not None:
                        done.append((conv, *render(messages)))
                    conv, messages = row.conv_id, []
                messages.append((row.role, row.text))
            yield pd.DataFrame(done, columns=["conv_id", "formatted", "loss_start", "loss_end"])
        if conv is not None:
            yield pd.DataFrame([(conv, *render(messages))], columns=["conv_id", "formatted", "loss_start", "loss_end"])

    # folding keeps conversations together and in order, so no further shuffle is needed
    return fold_events(events).mapInPandas(write, RENDERED)
