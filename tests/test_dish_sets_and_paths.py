"""Dish sets and cuisine paths against plain searches, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from thali.operators.customers import cuisine_order_paths, customer_value_scores
from thali.operators.dish_sets import closed_dish_sets, dish_sets_for_combos
from thali.operators.recommendations import city_dish_shares, customer_lines, recommended_dishes
from thali.operators.scorecards import monthly_outlet_scorecards
from thali.sources.schemas import BASKET_LINES, BASKETS, CLEAN_LINES, RAW_TABLES


def test_dish_sets_match_all_intersections(spark):
    rng = random.Random(7)
    baskets = [sorted(rng.sample("abcdefgh", rng.randint(0, 7))) for _ in range(40)]
    baskets += [list("bcd")] * 3 + [[], ["é", "Ä", "z", "a"], ["é", "Ä", "z", "b"]]
    want = {}
    for size in range(3, 9):
        for dishes in itertools.combinations(sorted({d for b in baskets for d in b}), size):
            held_by = [set(b) for b in baskets if set(dishes) <= set(b)]
            if len(held_by) > 1 and set.intersection(*held_by) == set(dishes):
                want[dishes] = len(held_by)
    found = closed_dish_sets(spark.createDataFrame([(b,) for b in baskets], "dishes array<string>")).collect()
    assert len(found) == len(want)
    assert {tuple(r.dishes): r.baskets_together for r in found} == want


def test_a_dish_in_every_basket_joins_every_set(spark):
    baskets = spark.createDataFrame([(list("mab"),), (list("mabc"),), (list("mxy"),), (list("mxyz"),)], "dishes array<string>")
    found = {(tuple(r.dishes), r.baskets_together) for r in closed_dish_sets(baskets).collect()}
    assert found == {(("a", "b", "m"), 2), (("m", "x", "y"), 2)}


def test_no_baskets_give_no_sets(spark):
    assert closed_dish_sets(spark.createDataFrame([], "dishes array<string>")).collect() == []


def test_paths_need_different_visits_and_may_repeat(spark):
    # each string is one customer's visits; letters in brackets are cuisines of one visit
    visits = {1: ["a", "b", "a"], 2: ["ab", "a"], 3: ["ab"], 4: ["b", "c", "a"]}
    lines, links, baskets = [], [], []
    for customer, cuisines in visits.items():
        for day, together in enumerate(cuisines, 1):
            basket = customer * 10 + day
            baskets.append((basket, customer, dt.datetime(2025, 5, day, tzinfo=dt.timezone.utc)))
            for cuisine in together:
                links.append((len(lines), basket))
                lines.append((len(lines), cuisine))
    found = cuisine_order_paths(spark.createDataFrame(lines, "line_id long, category string"),
                                spark.createDataFrame(links, "line_id long, basket_id long"),
                                spark.createDataFrame(baskets, "basket_id long, customer_id long, placed_at timestamp"), percent=50)
    assert {tuple(r.cuisines): (r.customers, str(r.customer_pct)) for r in found.collect()} == {
        ("a", "a"): (2, "50.00"), ("b", "a"): (3, "75.00")}


def test_empty_tables_give_empty_results(spark):
    lines, links, baskets, outlets = (
        spark.createDataFrame([], schema) for schema in (CLEAN_LINES, BASKET_LINES, BASKETS, RAW_TABLES["outlets"]))
    training = customer_lines(lines, links, baskets)
    for result in (customer_value_scores(lines, links, baskets), cuisine_order_paths(lines, links, baskets),
                   dish_sets_for_combos(lines, links), monthly_outlet_scorecards(lines, outlets, links, baskets),
                   recommended_dishes(training, city_dish_shares(training))):
        assert result.collect() == []
