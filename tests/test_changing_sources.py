"""Tables stored as folders, files that arrive later, and hand-made late changes.

All rows below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from thali.operators import cleaning, modeling, outlets
from thali.plans import reports, star, streams
from thali.sources.schemas import CLEAN_LINES, DISH_ORDERS, OUTLET_CHANGES, OUTLETS
from thali.sources.tables import read_exports


def _at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def _order(line, batch, exported, ordered, price="100.00", outlet=None, name="A"):
    return (line, batch, _at(exported), dt.date.fromisoformat(ordered) if ordered else None,
            "S", "C", "L", name, outlet, "Curry", "Dal", D(price), None, None)


def _folder_copy(spark, source, target, tables):
    for name in tables:
        table = spark.read.parquet(f"{source}/{name}.parquet")
        table.repartition(3).write.parquet(f"{target}/{name}.parquet")


def test_streams_read_tables_stored_as_folders(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    _folder_copy(spark, source, scratch, ["dish_orders", "outlets", "outlet_changes"])
    for job in (streams.stream_arrival_windows, streams.stream_outlet_changes, streams.stream_daily_kpis):
        want = sorted(map(str, job(spark, source).collect()))
        assert want and sorted(map(str, job(spark, scratch).collect())) == want


def test_reports_include_files_that_arrive_later(spark, data_root, scratch):
    _folder_copy(spark, f"{data_root}/sf0.001", scratch, ["dish_orders"])
    before = reports.total_orders(spark, scratch).first()[0]
    raw = spark.read.parquet(f"{scratch}/dish_orders.parquet").checkpoint()
    raw.withColumn("line_id", F.col("line_id") + 10**12).write.mode("append").parquet(f"{scratch}/dish_orders.parquet")
    assert reports.total_orders(spark, scratch).first()[0] == 2 * before


def test_every_city_gets_a_forecast(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.01/dish_orders.parquet")
    lines = cleaning.clean_order_lines(raw).checkpoint()
    cities = modeling.demand_forecast(lines).select("state", "city").distinct().count()
    assert cities == lines.select("state", "city").distinct().count()


def test_csv_arrays_are_parsed(spark, scratch):
    header = ",".join(f.name for f in OUTLETS.fields)
    at = OUTLETS.fieldNames().index("cuisines")
    cells = ['"[""Thai"",""Pizza""]"', "Thai | Pizza", "Thai", ""]
    rows = [",".join(cell if i == at else "" for i in range(len(OUTLETS.fields))) for cell in cells]
    with open(f"{scratch}/outlets.csv", "w") as file:
        file.write("\n".join([header, *rows]))
    found = [r["cuisines"] for r in read_exports(spark, f"{scratch}/outlets.csv", "outlets", "csv").collect()]
    assert found == [["Thai", "Pizza"], ["Thai", "Pizza"], ["Thai"], None]


def test_revenue_known_at_month_close(spark):
    rows = [
        _order(1, 1, "2025-01-05", "2025-01-04"),                     # never changed
        _order(2, 1, "2025-01-05", "2025-01-04"),                     # corrected after the close
        _order(2, 2, "2025-02-03", "2025-01-04", "70.00"),
        _order(3, 1, "2025-01-05", "2025-01-04"),                     # already invalid at the close
        _order(3, 2, "2025-01-09", None),
        _order(4, 3, "2025-02-10", "2025-01-30", "5.00"),             # late
        _order(5, 1, "2025-01-05", "2025-01-04", "9.00"),             # sent twice in one file
        _order(5, 1, "2025-01-05", "2025-01-04", "9.00"),
    ]
    found = cleaning.late_correction_impact(spark.createDataFrame(rows, DISH_ORDERS)).collect()
    assert [tuple(r) for r in found] == [(2025, 1, D("209.00"), D("184.00"), D("-25.00"), 2)]


def _outlet(outlet, name):
    values = {"outlet_id": outlet, "restaurant_name": name, "locality_id": 1, "state": "S", "city": "C", "location": "L",
              "listed_on": dt.date(2024, 1, 1), "updated_at": _at("2024-01-01")}
    return tuple(values.get(f) for f in OUTLETS.fieldNames())


def _change(change, outlet, at, kind, name=None, is_open=None):
    values = {"change_id": change, "outlet_id": outlet, "changed_at": _at(at), "change_type": kind,
              "restaurant_name": name, "is_open": is_open}
    return tuple(values.get(f) for f in OUTLET_CHANGES.fieldNames())


def test_closure_counts_only_lines_with_an_outlet(spark):
    listing = spark.createDataFrame([_outlet(1, "A"), _outlet(2, "A")], OUTLETS)
    # closed late on 31 March UTC, which is April further east
    changes = spark.createDataFrame([_change(1, 1, "2025-03-31T22:00", "close", is_open=False)], OUTLET_CHANGES)
    raw = [_order(i, 1, "2025-06-01", day, outlet=outlet) for i, (day, outlet) in enumerate(
        [("2025-02-01", 1), ("2025-02-02", 2), ("2025-02-03", None), ("2025-03-05", 2), ("2025-04-01", 2), ("2025-04-02", None)])]
    lines = cleaning.clean_order_lines(spark.createDataFrame(raw, DISH_ORDERS))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        found = outlets.outlet_closure_impact(lines, listing, changes).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r)[4:] for r in found] == [(1, 0, 1, 1)]


def test_rename_to_nothing_is_the_same_in_both_tables(spark):
    listing = spark.createDataFrame([_outlet(1, "A")], OUTLETS)
    changes = spark.createDataFrame([_change(1, 1, "2025-01-01", "rename"), _change(2, 1, "2025-02-01", "close", is_open=False)], OUTLET_CHANGES)
    history = outlets.outlet_history(listing, changes).where("is_current").first()
    assert history["restaurant_name"] is None
    assert outlets.current_outlets(listing, changes).first()["restaurant_name"] is None


def test_load_fails_when_a_fact_row_has_no_dimension_row(spark):
    lines = spark.createDataFrame(
        [(1, dt.date(2025, 1, 1), "S", "C", "L", "A", "Curry", "Dal", None, D("1.00"), None, None, 1, _at("2025-01-02"))], CLEAN_LINES)
    dims = {name: build(lines) for name, build in star.star.DIMENSION_BUILDERS.items()}
    fact = star.star.build_fact_orders(lines)
    star.check_fact(fact, dims)
    with pytest.raises(star.StarLoadError, match="dim_dish"):
        star.check_fact(fact, dims | {"dim_dish": dims["dim_dish"].limit(0)})
