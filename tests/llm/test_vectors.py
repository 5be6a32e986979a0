"""Embedding groups against brute force."""

from __future__ import annotations

import numpy as np

from thali.llm import vector_dedup

SCHEMA = "vec_id long, embedding array<float>, label int, rep string, n string"


def _truth(vectors):
    unit = vectors.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    return near


def test_recall_against_brute_force(spark):
    chance = np.random.default_rng(5)
    base = chance.normal(size=(3000, 32))
    near = base[:1500] + chance.normal(size=(1500, 32)) * chance.uniform(0.1, 0.5, (1500, 1))
    vectors = np.concatenate([base, near]).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist(), 0, "", "") for i, v in enumerate(vectors)], SCHEMA)
    truth = _truth(vectors)
    found = vector_dedup.near_duplicate_vectors(table).toPandas().set_index("vec_id").sort_index()
    assert (found["n_links"].to_numpy() <= truth.sum(axis=1)).all()
    assert found["n_links"].sum() >= 0.95 * truth.sum() > 1000
    assert (found["kept"] == (found.index == found["component_id"])).all()


def test_every_row_of_the_table_is_returned(spark, data_root):
    source = f"{data_root}/sf0.01"
    found = vector_dedup.embedding_near_duplicates(spark, source)
    assert found.count() == spark.read.parquet(f"{source}/embeddings.parquet").count()


def test_dense_groups_in_small_chunks(spark):
    chance = np.random.default_rng(1)
    centres = chance.normal(size=(4, 9))
    vectors = np.concatenate([c + chance.normal(scale=0.05, size=(60, 9)) for c in centres] + [chance.normal(size=(80, 9))])
    vectors = np.concatenate([vectors, vectors[:50], vectors[:1].repeat(30, 0)]).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist(), 0, "", "") for i, v in enumerate(vectors)], SCHEMA)
    distinct = vector_dedup.comparable_vectors(table)
    index, _ = vector_dedup.fit_index(distinct)
    cells = len(index.first) * len(index.second)
    found = vector_dedup.near_links(distinct, index, cells, chunk_rows=7).toPandas()
    links = found.groupby("src")["links"].sum()
    near = _truth(vectors)
    copies = (vectors[:, None] == vectors[None]).all(2).sum(1) - 1
    want = near.sum(axis=1) - copies
    reps = [r["rep"] for r in distinct.collect()]
    assert {int(r): int(links.get(r, 0)) for r in reps} == {r: int(want[r]) for r in reps}


def test_odd_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 0.0]), (4, None), (5, []), (6, [0.0, 0.0]), (7, [nan, 1.0]),
            (8, [inf, 1.0]), (9, [1.0, None]), (10, [0.0, 1.0]), (None, [0.0, 1.0]), (11, [1e-30, 0.0]), (12, None), (13, [3.0])]
    table = spark.createDataFrame([(i, v, 0, "", "") for i, v in rows], SCHEMA)
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in vector_dedup.near_duplicate_vectors(table).collect()}
    assert len(found) == len(rows)
    assert all(found[i] == (4, 1, i == 1) for i in (1, 2, 3, 11, 13))
    assert all(found[i] == (0, i, True) for i in (4, 5, 6, 7, 8, 9, 12))
    assert found[10][1:] == (10, True)
    assert vector_dedup.near_duplicate_vectors(table.limit(0)).count() == 0
