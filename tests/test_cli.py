"""The command line finds every job and runs one."""

from __future__ import annotations

from thali.__main__ import jobs, main
from thali.operators.segments import cuisine_opportunities
from thali.plans.context import clean_lines


def test_every_job_is_listed():
    names = jobs()
    assert {"kpi_summary", "build_star", "stream_daily_kpis", "rating_prediction",
            "ingest_dish_orders", "current_outlets"} <= set(names)
    assert len(names) >= 80


def test_run_writes_parquet(spark, data_root, scratch):
    assert main(["run", "monthly_trend", f"{data_root}/sf0.001", "--out", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0


def test_slice_takes_groups_and_a_filter(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    assert main(["slice", source, "--by", "state", "year(order_date) AS year", "--where", "price_inr > 200",
                 "--out", f"{scratch}/out"]) == 0
    found = spark.read.parquet(f"{scratch}/out")
    assert found.columns[:2] == ["state", "year"]
    assert found.agg({"total_orders": "sum"}).first()[0] == clean_lines(spark, source).where("price_inr > 200").count()


def test_opportunities_take_cut_offs(spark):
    rows = [("a", 4.5)] * 3 + [("b", 3.0)] * 3 + [("c", 4.5)]
    lines = spark.createDataFrame(rows, "category string, rating double").selectExpr(
        "category", "CAST(rating AS DECIMAL(2,1)) AS rating")
    found = cuisine_opportunities(lines, min_orders=3, min_rating=4.5).collect()
    assert {r.cuisine: r.segment for r in found} == {
        "a": "strong", "b": "quality_improvement", "c": "growth_opportunity"}
