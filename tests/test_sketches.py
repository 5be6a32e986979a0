"""Approximate summaries checked against exact answers on the same clean lines."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from tests.compare import duck_connection
from thali.operators.cleaning import CLEAN_LINES_CTE
from thali.operators.price_bands import _segment_cost, optimal_groups
from thali.plans import sketches


@pytest.fixture(scope="module")
def exact(data_root):
    source = f"{data_root}/sf0.01"
    con = duck_connection(source)
    con.execute(f"CREATE TABLE clean AS {CLEAN_LINES_CTE} SELECT * FROM clean_lines")
    return source, con


def test_distinct_dishes_within_five_percent(spark, exact):
    source, con = exact
    want = {(s, c): n for s, c, n in con.execute(
        "SELECT state, city, count(DISTINCT dish_name) FROM clean GROUP BY 1, 2").fetchall()}
    got = {(r.state, r.city): r.distinct_dishes_estimate
           for r in sketches.approx_distinct_dishes_by_city(spark, source).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def _rank_ok(prices, v, p, n):
    below = int(np.sum(prices < v))
    at_or_below = int(np.sum(prices <= v))
    return below <= (p + 0.01) * n and at_or_below >= (p - 0.01) * n


def test_price_quantiles_rank_error(spark, exact):
    source, con = exact
    prices = np.array([float(r[0]) for r in con.execute("SELECT price_inr FROM clean").fetchall()])
    rows = sorted(sketches.approx_price_quantiles(spark, source).collect())
    assert [r.percentile for r in rows] == [0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
    values = [float(r.price_inr) for r in rows]
    assert values == sorted(values)
    assert all(_rank_ok(prices, v, r.percentile, len(prices)) for r, v in zip(rows, values))
    assert all(v in set(prices) for v in values)


def test_equi_depth_bands(spark, exact):
    source, con = exact
    prices = np.array([float(r[0]) for r in con.execute("SELECT price_inr FROM clean").fetchall()])
    rows = sorted(sketches.equi_depth_price_bands(spark, source).collect())
    assert [r.band for r in rows] == [0, 1, 2, 3, 4]
    assert rows[0].lower_bound is None and rows[4].upper_bound is None
    cuts = [float(r.upper_bound) for r in rows[:4]]
    for q, c in zip((0.2, 0.4, 0.6, 0.8), cuts):
        assert _rank_ok(prices, c, q, len(prices))
    edges = [-np.inf, *cuts, np.inf]
    for r in rows:
        assert r.total_orders == int(np.sum((prices >= edges[r.band]) & (prices < edges[r.band + 1])))
    assert sum(r.total_orders for r in rows) == len(prices)


def test_heavy_dishes(spark, exact):
    source, con = exact
    share = {d: s for d, s in con.execute(
        "SELECT dish_name, 100.0 * count(*) / (SELECT count(*) FROM clean) FROM clean GROUP BY 1"
    ).fetchall()}
    got = {r.dish_name: r.estimated_share_pct
           for r in sketches.approx_heavy_dishes(spark, source).collect()}
    assert {d for d, s in share.items() if s >= 1.0} <= got.keys()
    assert all(share[d] >= 0.9 for d in got)
    assert all(abs(got[d] - share[d]) <= 0.1 * share[d] for d in got)


def test_heavy_dishes_with_few_counters(spark):
    # made-up lines: a hot dish, a warm dish and a long tail, spread over tasks
    rows = [("hot",)] * 300 + [("warm",)] * 60 + [(f"tail{i}",) for i in range(640)]
    lines = spark.createDataFrame(rows, "dish_name string").repartition(4)
    from thali.operators.approx import approx_heavy_dishes
    got = {r.dish_name: r.estimated_share_pct
           for r in approx_heavy_dishes(lines, share_pct=5.0, counters=50).collect()}
    assert set(got) == {"hot", "warm"}
    assert abs(got["hot"] - 30.0) <= 3.0 and abs(got["warm"] - 6.0) <= 2.0


def test_optimal_groups_match_brute_force():
    rng = np.random.default_rng(7)
    for _ in range(200):
        m = int(rng.integers(1, 10))
        prices = np.sort(rng.choice(np.arange(1, 50), m, replace=False)).astype(float)
        counts = rng.integers(1, 5, m).astype(float)
        k = min(5, m)
        w = np.concatenate([[0], np.cumsum(counts)])
        s1 = np.concatenate([[0], np.cumsum(prices * counts)])
        s2 = np.concatenate([[0], np.cumsum(prices * prices * counts)])

        def cost(starts):
            b = [*starts, m]
            return sum(_segment_cost(s1, s2, w, b[i], b[i + 1] - 1) for i in range(k))

        best = min(cost([0, *c]) for c in itertools.combinations(range(1, m), k - 1))
        assert abs(cost(optimal_groups(prices, counts, k)) - best) < 1e-6


def test_optimal_price_bands_cover_all_lines(spark, exact):
    source, con = exact
    n, distinct = con.execute("SELECT count(*), count(DISTINCT price_inr) FROM clean").fetchone()
    rows = sorted(sketches.optimal_price_bands(spark, source).collect())
    assert len(rows) == min(5, distinct)
    assert sum(r.lines for r in rows) == n
    assert all(a.max_price < b.min_price for a, b in zip(rows, rows[1:]))
