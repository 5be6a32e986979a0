"""Token counts against splitting the whole file at once."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from thali.llm import token_scan
from thali.llm.store import one_task_each


def _plain(tokens, separator):
    rows, start = [], 0
    for i, t in enumerate(tokens):
        if t == separator:
            rows.append((len(rows), start, i - start, True))
            start = i + 1
    return rows + ([(len(rows), start, len(tokens) - start, False)] if start < len(tokens) else [])


@pytest.mark.parametrize("width", [2, 4])
def test_blocks_are_stitched(spark, scratch, width):
    chance = np.random.default_rng(width)
    files = {"mixed": chance.integers(0, 9, 1000), "none": np.full(300, 5), "all": np.full(70, 7), "empty": np.array([]),
             "last": np.append(np.full(128, 1), 7), "long": np.concatenate([[7], np.full(500, 2), [7, 7], np.full(90, 3)])}
    rows = []
    for name, tokens in files.items():
        tokens.astype(f"<u{width}").tofile(f"{scratch}/{name}")
        rows.append((f"{scratch}/{name}", len(tokens) * width, "clash"))
    table = spark.createDataFrame(rows, "path string, bytes long, tokens string")
    found = {}
    for r in token_scan.count_tokens(table, 7, width, block_tokens=64).collect():
        found.setdefault(r["path"].rsplit("/", 1)[1], []).append((r["document"], r["start"], r["tokens"], r["complete"]))
    for name, tokens in files.items():
        assert sorted(found.get(name, [])) == _plain(tokens, 7)
    assert token_scan.count_tokens(table.limit(0), 7, width).count() == 0
    blocks = table.select("path", F.explode(F.sequence(F.lit(0), F.lit(15))).alias("block"))
    assert one_task_each(blocks, "path", "block").select(F.spark_partition_id()).distinct().count() > 30


def test_cut_file_is_refused(spark, scratch):
    table = spark.createDataFrame([(f"{scratch}/x", 3)], "path string, bytes long")
    with pytest.raises(Exception, match="no multiple"):
        token_scan.count_tokens(table, 7).count()
