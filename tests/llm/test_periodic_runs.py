"""Periodic runs against a search over every period, and what is left of texts."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from thali.llm import periodic_runs


def _plain_runs(words, min_words=6, min_repeats=4):
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(min_words, min_repeats * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def _texts():
    rng = random.Random(13)
    for size in range(1, 4):
        for _ in range(400):
            yield rng.choices("abc"[:size], k=rng.randint(0, 60))
    for _ in range(200):
        words = [rng.choice("abcdefgh") for _ in range(rng.randint(0, 40))]
        for _ in range(rng.randint(1, 3)):
            unit = rng.choices("abcx", k=rng.randint(1, 9))
            words += (unit * 9)[:rng.randint(1, 9 * len(unit))] + rng.choices("abcdefgh", k=rng.randint(0, 9))
        yield words


def test_runs_match_plain_version():
    seen = 0
    for words in _texts():
        ids = np.array([ord(w) for w in words], np.int64)
        for limits in ((6, 4), (2, 2), (9, 3)):
            assert periodic_runs.runs(ids, *limits) == _plain_runs(words, *limits), words
        seen += len(_plain_runs(words))
    assert seen > 300


def test_long_runs_are_fast_to_find():
    assert periodic_runs.runs(np.zeros(200_000, np.int64)) == [(0, 1, 200_000)]
    ids = np.concatenate([np.arange(1000) % 300, np.arange(100_000) % 7919 + 1000])
    assert periodic_runs.runs(ids) == [(1000, 7919, 100_000)]


def test_texts_keep_one_period(spark):
    rows = [(1, "so it is  so it is\nso it is so it is so then"), (2, None), (3, " \t"), (4, "é é é é é é b"),
            (5, "a b a b a b"), (5, "a b a b a b"), (6, "word " * 5 + "\x0bword"), (7, "no break " * 7)]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, doc string, runs string")
    done = periodic_runs.collapse_runs(docs)
    found = sorted((r["doc"]["doc_id"], r["text"], [tuple(x) for x in r["runs"]]) for r in done.collect())
    assert found == [(1, "so it is then", [(0, 13, 3)]), (2, "", []), (3, "", []), (4, "é b", [(0, 6, 1)]),
                     (5, "a b a b a b", []), (5, "a b a b a b", []), (6, "word", [(0, 6, 1)]), (7, "no break", [(0, 7, 1)])]
    assert periodic_runs.collapse_runs(docs.where(F.lit(False))).count() == 0
