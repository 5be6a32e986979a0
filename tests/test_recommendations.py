"""Recommended dishes: better than the overall favourites, and never learnt from held-out baskets."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from thali.operators.recommendations import city_dish_shares, customer_lines, recommended_dishes
from thali.plans.context import clean_lines
from thali.plans.models import dish_recommendations
from thali.sources.tables import read_table


@pytest.mark.parametrize("table_set", ["sf0.01", "sf0.1"])
def test_more_hits_than_the_overall_favourites(spark, data_root, table_set):
    source = f"{data_root}/{table_set}"
    found = dish_recommendations(spark, source).toPandas()
    ordered = customer_lines(clean_lines(spark, source), read_table(spark, source, "basket_lines"),
                             read_table(spark, source, "baskets")).toPandas()
    held, training = ordered[ordered.held_out], ordered[~ordered.held_out]
    assert held.customer_id.nunique() == held.basket_id.nunique() > 500
    assert (found.groupby("customer_id").dish_name.nunique() == 10).all()
    assert set(found.customer_id) == set(training.customer_id)
    assert set(found.dish_name) <= set(training.dish_name)
    fans = training.drop_duplicates(["customer_id", "dish_name"]).groupby("dish_name").size().reset_index(name="n")
    favourites = fans.sort_values(["n", "dish_name"], ascending=[False, True]).dish_name[:10]
    hits = held.merge(found, on=["customer_id", "dish_name"]).basket_id.nunique()
    assert hits > 1.1 * held[held.dish_name.isin(favourites)].basket_id.nunique()


def test_last_baskets_are_held_out_and_few_dishes_all_listed(spark):
    # made-up customers: one with two baskets at one time, one with a single basket, and a guest
    at = dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)
    baskets = spark.createDataFrame([(1, 7, at), (2, 7, at), (3, 8, at), (4, None, at)], "basket_id long, customer_id long, placed_at timestamp")
    links = spark.createDataFrame([(n, n) for n in range(1, 5)], "line_id long, basket_id long")
    lines = spark.createDataFrame([(1, "S", "C", "rice"), (2, "S", "C", "secret"), (3, "S", "D", "soup"), (4, "S", "C", "tea")],
                                  "line_id long, state string, city string, dish_name string")
    ordered = customer_lines(lines, links, baskets)
    assert {r.basket_id: r.held_out for r in ordered.collect()} == {1: False, 2: True, 3: False}
    training = ordered.where(~F.col("held_out"))
    found = recommended_dishes(training, city_dish_shares(training)).collect()
    assert sorted(map(tuple, found)) == [(7, 1, "rice"), (7, 2, "soup"), (8, 1, "soup"), (8, 2, "rice")]
