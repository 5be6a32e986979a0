"""Hand-made dish lines with known answers.

All rows below are made up for the test.  Lines 1-8 are the valid core;
the rest exercise copies, re-sends with padding, corrections, rejected
versions, out-of-range ratings and version order.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from thali.operators import cleaning, concentration, geography, kpis, menu, segments, trends
from thali.sources.schemas import DISH_ORDERS

T0 = dt.datetime(2025, 6, 1, 8, 0)


def _row(line, batch, ingested, order, state, city, loc, rest, cat, dish, price, rating, count,
         outlet=None):
    return (line, batch, ingested, order, state, city, loc, rest, outlet, cat, dish,
            None if price is None else D(price), None if rating is None else D(rating), count)


def d(s):
    return dt.date.fromisoformat(s)


ROWS = [
    _row(1, 1, T0, d("2024-11-04"), "North", "Alder", "Centre", "A", "Curry", "Dal", "500.00", "4.5", 120),
    _row(2, 1, T0, d("2024-11-10"), "North", "Alder", "Docks", "A", "Curry", "Korma", "300.00", "4.0", 80),
    _row(3, 1, T0, d("2024-12-02"), "North", "Birch", "Centre", "A", "Pizza", "Margherita", "200.04", "3.0", 15),
    _row(4, 1, T0, d("2024-12-31"), "North", "Birch", "Centre", "B", "Pizza", "Margherita", "300.01", "3.9", 40),
    _row(5, 1, T0, d("2024-12-31"), "South", "Cedar", "Market", "B", "Pizza", "Marinara", "99.99", None, 0),
    _row(6, 1, T0, d("2025-01-01"), "South", "Cedar", "Market", "C", "Curry", "Dal", "300.00", "4.2", 60),
    _row(7, 1, T0, d("2025-03-03"), "South", "Alder", "Centre", "C", "Dessert", "Kulfi", "100.00", "4.8", 10),
    _row(8, 1, T0, d("2025-03-09"), "South", "Cedar", "Market", "D", "Salad", "Greens", "200.00", "2.5", 5),
    # exact copy of line 1 in the same file
    _row(1, 1, T0, d("2024-11-04"), "North", "Alder", "Centre", "A", "Curry", "Dal", "500.00", "4.5", 120),
    # re-send of line 2 in a later file, padded with a space and a tab
    _row(2, 2, T0 + dt.timedelta(days=1), d("2024-11-10"), "North", "Alder", "Docks", " A\t",
         "Curry", "Korma", "300.00", "4.0", 80),
    # rejected: missing city, blank dish, missing price, future order date
    _row(11, 1, T0, d("2025-01-05"), "South", None, "Market", "C", "Curry", "Dal", "150.00", "4.1", 7),
    _row(12, 1, T0, d("2025-01-06"), "South", "Cedar", "Market", "C", "Curry", " \t", "150.00", "4.1", 7),
    _row(13, 1, T0, d("2025-01-07"), "South", "Cedar", "Market", "C", "Curry", "Dal", None, "4.1", 7),
    _row(14, 1, T0, d("2025-06-02"), "South", "Cedar", "Market", "C", "Curry", "Dal", "150.00", "4.1", 7),
    # line 15: valid first, then corrected to a zero price: the line is dropped
    _row(15, 1, T0, d("2025-01-08"), "South", "Cedar", "Market", "C", "Curry", "Dal", "150.00", "4.1", 7),
    _row(15, 2, T0 + dt.timedelta(days=1), d("2025-01-08"), "South", "Cedar", "Market", "C",
         "Curry", "Dal", "0.00", "4.1", 7),
    # line 16: invalid (negative price) in its latest version, valid in an older one
    # carried by a later file: the later ingested_at wins, so it is dropped
    _row(16, 3, T0, d("2025-01-09"), "South", "Cedar", "Market", "C", "Curry", "Dal", "150.00", "4.1", 7),
    _row(16, 2, T0 + dt.timedelta(hours=1), d("2025-01-09"), "South", "Cedar", "Market", "C",
         "Curry", "Dal", "-1.00", "4.1", 7),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, DISH_ORDERS)


@pytest.fixture(scope="module")
def lines(raw):
    return cleaning.clean_order_lines(raw).cache()


def test_cleaning(raw, lines):
    assert sorted(r.line_id for r in lines.collect()) == [1, 2, 3, 4, 5, 6, 7, 8]
    line2 = lines.where("line_id = 2").first()
    assert line2.restaurant_name == "A" and line2.batch_id == 2
    rejected = {r.line_id: r.reasons for r in cleaning.quarantine_invalid_lines(raw).collect()}
    assert rejected == {11: ["missing_city"], 12: ["missing_dish_name"], 13: ["missing_price"],
                        14: ["future_order_date"], 15: ["bad_price"], 16: ["bad_price"]}
    again = cleaning.clean_order_lines(lines)
    assert sorted(again.collect()) == sorted(lines.collect())


def test_out_of_range_ratings_become_null(spark):
    rows = [_row(1, 1, T0, d("2025-01-01"), "S", "C", "L", "R", "K", "Dish", "10.00", "7.0", -3),
            _row(2, 1, T0, d("2025-01-01"), "S", "C", "L", "R", "K", "Dish", "10.00", "0.5", 2),
            _row(3, 1, T0, d("2025-01-01"), "S", "C", "L", "R", "K", "Dish", "10.00", "1.0", 0)]
    got = sorted(cleaning.clean_order_lines(spark.createDataFrame(rows, DISH_ORDERS)).select(
        "line_id", "rating", "rating_count").collect())
    assert [(r.rating, r.rating_count) for r in got] == [(None, None), (None, 2), (D("1.0"), 0)]


def test_duplicates_and_profiles(raw):
    dup = {r.line_id: (r.copies, r.batches, r.versions, r.is_correction)
           for r in cleaning.find_duplicate_lines(raw).collect()}
    assert dup == {1: (2, 1, 1, False), 2: (2, 2, 2, True), 15: (2, 2, 2, True),
                   16: (2, 2, 2, True)}
    nulls = {r.column_name: (r.null_count, r.blank_count)
             for r in cleaning.null_profile(raw).collect()}
    assert nulls["city"] == (1, 0) and nulls["dish_name"] == (0, 1)
    assert nulls["price_inr"] == (1, 0) and nulls["rating"] == (1, 0)
    variants = {(r.column_name, r.canonical): (r.variants, r.rows)
                for r in cleaning.label_variants(raw).collect()}
    assert variants == {("restaurant_name", "a"): (2, 5)}


def test_kpis(lines):
    row = kpis.kpi_summary(lines).first()
    assert row.asDict() == {"total_orders": 8, "total_revenue": D("2000.04"),
                            "avg_dish_price": D("250.01"), "avg_rating": D("3.84"),
                            "high_rating_percentage": D("50.00")}
    by_state = {r.state: tuple(r)[1:] for r in kpis.state_kpis(lines).collect()}
    assert by_state == {
        "North": (4, D("1300.05"), D("325.01"), D("3.85"), D("50.00")),
        "South": (4, D("699.99"), D("175.00"), D("3.83"), D("50.00"))}


def test_empty_and_unrated_inputs(lines):
    empty = lines.where("false")
    row = kpis.kpi_summary(empty).first()
    assert row.total_orders == 0
    assert (row.total_revenue, row.avg_dish_price, row.avg_rating,
            row.high_rating_percentage) == (None, None, None, None)
    assert trends.monthly_trend(empty).count() == 0
    assert concentration.restaurant_pareto(empty).count() == 0
    unrated = lines.where("line_id = 5")
    row = kpis.kpi_summary(unrated).first()
    assert row.avg_rating is None and row.high_rating_percentage == D("0.00")
    assert segments.cuisine_opportunities(unrated).first().segment == "unrated"


def test_trends(lines):
    growth = [tuple(r) for r in trends.mom_order_growth(lines).orderBy("year", "month").collect()]
    assert growth == [(2024, 11, 2, None), (2024, 12, 3, 1), (2025, 1, 1, -2), (2025, 3, 2, 1)]
    revenue = trends.mom_revenue_growth(lines).collect()
    assert [r.revenue_growth for r in revenue] == [None, D("-199.96"), D("-300.04"), D("0.00")]
    assert [r.month_name for r in revenue] == ["November", "December", "January", "March"]
    weekdays = [(r.weekday, r.weekday_name, r.total_orders, r.total_revenue)
                for r in trends.weekday_trend(lines).collect()]
    assert weekdays == [(1, "Monday", 3, D("800.04")), (2, "Tuesday", 2, D("400.00")),
                        (3, "Wednesday", 1, D("300.00")), (7, "Sunday", 2, D("500.00"))]
    rolling = {(r.year, r.month): r.rolling_3m_revenue
               for r in trends.rolling_three_month_revenue(lines).collect()}
    assert rolling[(2025, 3)] == D("600.00")  # January + March, February empty
    assert rolling[(2025, 1)] == D("1700.04")


def test_places_and_menu(lines):
    top = [(r.rank, r.state, r.city, r.total_orders)
           for r in geography.top_cities_by_orders(lines, 3).collect()]
    assert top == [(1, "South", "Cedar", 3), (2, "North", "Alder", 2), (3, "North", "Birch", 2)]
    share = {(r.state, r.city): (r.total_revenue, r.revenue_pct)
             for r in geography.city_revenue_share(lines).collect()}
    assert share == {("North", "Alder"): (D("800.00"), D("40.00")),
                     ("South", "Cedar"): (D("599.99"), D("30.00")),
                     ("North", "Birch"): (D("500.05"), D("25.00")),
                     ("South", "Alder"): (D("100.00"), D("5.00"))}
    rest = [(r.restaurant_name, r.total_orders, r.total_revenue)
            for r in menu.top_restaurants_by_orders(lines).collect()]
    assert rest == [("A", 3, D("1000.04")), ("B", 2, D("400.00")), ("C", 2, D("400.00")),
                    ("D", 1, D("200.00"))]
    dishes = [(r.dish_name, r.total_orders) for r in menu.top_dishes_by_orders(lines, 3).collect()]
    assert dishes == [("Dal", 2), ("Margherita", 2), ("Greens", 1)]
    bands = [(r.band, r.total_orders) for r in menu.orders_by_price_range(lines).collect()]
    assert bands == [(0, 1), (1, 1), (2, 2), (3, 3), (4, 1)]


def test_segments_and_pareto(lines):
    seg = {r.cuisine: (r.total_orders, r.avg_rating, r.segment)
           for r in segments.cuisine_opportunities(lines).collect()}
    assert seg == {"Curry": (3, D("4.23"), "strong"),
                   "Pizza": (3, D("3.45"), "quality_improvement"),
                   "Dessert": (1, D("4.80"), "growth_opportunity"),
                   "Salad": (1, D("2.50"), "weak")}
    pareto = [(r.restaurant_name, round(r.cumulative_revenue_pct, 4))
              for r in concentration.restaurant_pareto(lines).collect()]
    assert pareto == [("A", 50.001), ("B", 90.0002), ("C", 90.0002), ("D", 100.0)]
    leaders = [r.restaurant_name for r in concentration.pareto_leaders(lines).collect()]
    assert leaders == ["A", "B", "C"]
    busy = {r.restaurant_name for r in menu.busy_restaurants(lines, 2).collect()}
    assert busy == {"A", "B", "C"}


def test_pareto_is_the_same_with_one_or_many_ranges(lines, spark):
    from thali.functions.cumulative import descending_cumulative_share
    per = lines.groupBy("dish_name").agg(F.sum("price_inr").alias("v"))
    one = descending_cumulative_share(per, "v", "s", buckets=1).collect()
    many = descending_cumulative_share(per, "v", "s", buckets=5).collect()
    assert sorted(one) == sorted(many)


def test_filter_groups_and_split(raw, lines):
    kept = kpis.filter_groups(lines, ["restaurant_name"], F.col("total_orders") >= 2)
    assert sorted(r.restaurant_name for r in kept.collect()) == ["A", "B", "C"]
    clean, rejected = cleaning.split_versions(raw)
    assert sorted(clean.collect()) == sorted(lines.collect())
    assert sorted(r.line_id for r in rejected.collect()) == [11, 12, 13, 14, 15, 16]


def test_clean_lines_are_rebuilt_after_forget(spark, data_root):
    from thali.plans.context import clean_lines, forget_clean_lines, versions_path
    source = f"{data_root}/sf0.001"
    first = versions_path(spark, source)
    assert versions_path(spark, source) == first
    forget_clean_lines(spark, source)
    assert versions_path(spark, source) != first
    assert clean_lines(spark, source).count() > 0
