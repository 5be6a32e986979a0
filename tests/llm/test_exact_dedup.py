"""Equal texts found by block names, against grouping in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from thali.llm import exact_dedup

SCHEMA = "doc_id long, text string, row string, doc string, name long, n string"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "r", "d", 7, "n") for i, t in rows], SCHEMA)


def _check(rows, found):
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    want = []
    for text, ids in groups.items():
        ids.sort(key=lambda i: (i is None, -(i or 0)))
        digest = hashlib.sha256(text.encode()).hexdigest()
        want += [(i, ids[0], len(ids), k == 0, digest) for k, i in enumerate(ids)]
    got = [(r["doc"]["doc_id"], r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in found.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("mark", [F.xxhash64, lambda block: F.pmod(F.xxhash64(block), F.lit(5))], ids=["hash", "clashing hash"])
def test_groups_match_plain_version(spark, mark):
    rng = random.Random(11)
    texts = ["".join(rng.choices("abé", k=rng.randint(0, 9))) for _ in range(300)]
    texts += ["ab" * 50, "ab" * 50, "ab" * 50 + "a", "ab" * 49 + "ba", None, "", " ", "ab" * 64, "ab" * 64]
    rows = [(rng.randrange(10**6), t) for t in texts]
    rows += [(None, "ab"), (None, "only without an id"), (None, "only without an id"), (5, "twice"), (5, "twice"), (5, "other")]
    _check(rows, exact_dedup.equal_texts(_docs(spark, rows), block_bytes=4, mark=mark))


def test_long_texts_and_many_copies(spark):
    long = "".join(chr(97 + k * k % 26) for k in range(300_000))
    rows = [(i, "copy " * 2000) for i in range(400)] + [(1000, long), (1001, long), (1002, long[:-1] + "!"), (1003, "!" + long[1:])]
    _check(rows, exact_dedup.equal_texts(_docs(spark, rows)))


def test_one_row_of_each_text_stays_with_its_columns(spark):
    docs = _docs(spark, [(1, "a"), (2, "a"), (2, "a"), (3, None), (4, ""), (5, "b")])
    kept = exact_dedup.drop_equal_texts(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"], r["text"], r["name"]) for r in kept.collect()) == [(2, "a", 7), (4, "", 7), (5, "b", 7)]
    assert exact_dedup.equal_texts(docs.where(F.lit(False))).count() == 0
