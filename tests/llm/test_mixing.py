"""The mix against targets worked out by plain resharing, and on odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from thali.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string, copies string, name string"


def _plain_targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    total, full = 1.5 * sum(sizes.values()), {}
    while True:
        rest = total - sum(full.values())
        open_weight = sum(w for s, w in weight.items() if s not in full)
        share = {s: rest * w / open_weight for s, w in weight.items() if s not in full}
        over = [s for s in share if share[s] > 2 * sizes[s]]
        if not over:
            return {**full, **share}
        full |= {s: 2.0 * sizes[s] for s in over}


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, s, "x", "y", "z") for i, t, s in rows], SCHEMA)


def _rows():
    rng = random.Random(8)
    sources = ["b", "B", "é", "z", None, "10", "2"]
    rows = [(i, " w" * int(rng.lognormvariate(4, 1.2)), rng.choice(sources + ["b"] * 4)) for i in range(1500)]
    rows += [(2000 + i, "the same copy of a text " * 5, "z") for i in range(300)]
    return rows + [(3000, None, "b"), (3001, "", "only blank"), (3002, " \n", None), (3003, "w " * 50_000, "é")]


def test_taken_words_meet_targets(spark):
    rows = _rows()
    found = mixing.mix(_docs(spark, rows)).toPandas()
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    want = _plain_targets(sizes)
    assert len(found) == len(rows)
    assert found["taken"].le(2 * found["size"]).all()
    found["source"] = found["doc_id"].map({i: s for i, _, s in rows})
    for source, target in want.items():
        group = found[found["source"].isna() if source is None else found["source"] == source]
        assert group["target"].iloc[0] == pytest.approx(target)
        assert (group["source_size"] == sizes[source]).all()
        if source == "é":  # one document is most of this source
            continue
        assert group["taken"].sum() == pytest.approx(target, rel=0.01, abs=5)
    again = mixing.mix(_docs(spark, rows[::-1])).toPandas()
    assert again.set_index("doc_id")["taken"].to_dict() == found.set_index("doc_id")["taken"].to_dict()


def test_repeated_rows_follow_the_mix(spark):
    docs = _docs(spark, _rows())
    copies = {r["doc_id"]: r["copies"] for r in mixing.mix(docs).collect()}
    mixed = mixing.repeat_to_mix(docs)
    assert mixed.columns == docs.columns
    counts = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts == {i: n for i, n in copies.items() if n}


def test_odd_and_empty_tables(spark):
    assert mixing.mix(_docs(spark, [(1, "a b", "s")]).where(F.lit(False))).count() == 0
    found = mixing.mix(_docs(spark, [(1, None, None), (1, None, None), (None, "", "a")])).collect()
    assert [r["taken"] for r in found] == [0, 0, 0]
    assert mixing.repeat_to_mix(_docs(spark, [(None, "a b", "s"), (None, "a b", "s"), (4, "a b", "s")])).count() >= 3
