"""Standard spellings, recovered outlet ids and unusual days, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import  normalized
from thali.operators.anomalies import city_demand_anomalies
from thali.operators.labels import  standardize_labels, store_spellings
from thali.operators.outlets import current_outlets, outlet_history, recover_outlet_ids
from thali.plans import outlets as outlet_jobs
from thali.sources.schemas import OUTLET_CHANGES
from thali.sources.tables import read_table
from thali.streaming.outlets import apply_changes, current_table


def test_lines_move_only_for_columns_with_many_spellings(spark, scratch):
    # restaurant names have 5,000 spellings to replace, cities one
    names = spark.range(5000).selectExpr("'restaurant_name' AS column_name", "concat('NAME ', id) AS spelling",
                                         "concat('Name ', id) AS standard")
    replaced = names.union(spark.createDataFrame([("city", "PUNE", "Pune")], names.schema))
    lines = spark.range(5000).selectExpr(
        "id AS line_id", "current_date() AS order_date", "'S' AS state", "IF(id < 0, 'X', 'PUNE') AS city", "'L' AS location",
        "concat('NAME ', id) AS restaurant_name", "'C' AS category", "'D' AS dish_name", "id AS outlet_id",
        "1 AS price_inr", "1 AS rating", "1 AS rating_count")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    try:
        got = standardize_labels(lines, store_spellings(replaced, f"{scratch}/replaced"))
        plan = got._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert (plan.count("SortMergeJoin"), plan.count("BroadcastHashJoin")) == (1, 1), plan
    assert got.where("city = 'Pune' AND restaurant_name = concat('Name ', line_id)").count() == 5000


def test_quiet_and_busy_days(spark):
    start = dt.date(2024, 1, 1)
    # ten orders a day, but none on day 30 and forty on day 40
    counts = {day: {30: 0, 40: 40}.get(day, 10) for day in range(45)}
    rows = [("S", "C", start + dt.timedelta(day)) for day, n in counts.items() for _ in range(n)]
    lines = spark.createDataFrame(rows, "state string, city string, order_date date")
    found = {(r.order_date - start).days: (r.orders, r.direction) for r in city_demand_anomalies(lines).collect()}
    assert found == {30: (0, "collapse"), 40: (40, "jump")}


def test_a_city_that_falls_silent_shows(spark):
    start = dt.date(2024, 1, 1)
    rows = [("S", city, start + dt.timedelta(day)) for city, days in (("C", 60), ("Silent", 40)) for day in range(days)
            for _ in range(20)]
    lines = spark.createDataFrame(rows, "state string, city string, order_date date")
    found = city_demand_anomalies(lines).orderBy("order_date").first()
    assert (found.city, found.order_date, found.orders, found.direction) == ("Silent", start + dt.timedelta(40), 0, "collapse")


def test_outlets_found_by_name_on_the_day(spark):
    day, at = dt.date(2024, 5, 1), dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    renamed = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
    outlets = spark.createDataFrame([(1, "S", "C", "L"), (2, "S", "C", "L"), (3, "S", "C", "L")],
                                    "outlet_id long, state string, city string, location string")
    history = spark.createDataFrame(
        [(1, at, renamed, "Old"), (1, renamed, None, "Taj "), (2, at, None, "Twin"), (3, at, None, "TWIN")],
        "outlet_id long, valid_from timestamp, valid_to timestamp, restaurant_name string")
    lines = spark.createDataFrame(
        [(10, None, day, "taj"), (11, 99, day, "Twin"), (12, None, day, "Old"), (13, 1, day, "Taj"),
         (14, None, dt.date(2023, 1, 1), "OLD")],
        "line_id long, outlet_id long, order_date date, restaurant_name string").selectExpr(
        "*", "'s' AS state", "'C' AS city", "'L' AS location")
    got = recover_outlet_ids(lines, outlets, history)
    assert normalized(got.collect()) == normalized([
        (10, 1, "recovered", 1), (11, 2, "ambiguous", None), (12, 0, "unmatched", None), (14, 1, "recovered", 1)])


def test_later_events_update_the_stored_outlets(spark, data_root, scratch):
    source = f"{data_root}/odd"
    listing, changes = read_table(spark, source, "outlets"), read_table(spark, source, "outlet_changes")
    apply_changes(spark, listing, changes.where("change_id % 2 = 0"), scratch)
    store = apply_changes(spark, listing, changes, scratch)
    want = outlet_jobs.current_outlets(spark, source)
    assert normalized(current_table(store, want.schema).collect()) == normalized(want.collect())
    assert store.read(store.latest(), "outlet_events", OUTLET_CHANGES).groupBy("change_id").count().where(
        "count > 1").isEmpty()


def test_changed_listings_update_the_stored_outlets(spark, data_root, scratch):
    source = f"{data_root}/odd"
    listing, changes = read_table(spark, source, "outlets"), read_table(spark, source, "outlet_changes")
    apply_changes(spark, listing, changes, scratch)
    relisted = listing.where("outlet_id % 5 <> 0").withColumn("cost_for_two", F.expr(
        "IF(outlet_id % 2 = 0, cost_for_two + 100, cost_for_two)"))
    store = apply_changes(spark, relisted, changes, scratch)
    for name, build in (("current_outlets", current_outlets), ("outlet_history", outlet_history)):
        want = build(relisted, changes)
        assert normalized(store.read(store.latest(), name, want.schema).collect()) == normalized(want.collect()), name
