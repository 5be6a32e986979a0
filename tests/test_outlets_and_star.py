"""Outlet queries, the consistency check and the star load against reference SQL and laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck_connection, normalized
from thali.operators import consistency, outlets, star
from thali.operators.cleaning import CLEAN_ORDER_LINES_SQL
from thali.plans import outlets as outlet_jobs
from thali.plans import star as star_jobs
from thali.plans.context import clean_lines
from thali.sources.star_store import read_star

CASES = [
    (outlet_jobs.current_outlets, outlets.CURRENT_OUTLETS_SQL),
    (outlet_jobs.outlet_history, outlets.OUTLET_HISTORY_SQL),
    (outlet_jobs.outlet_name_mismatch, outlets.OUTLET_NAME_MISMATCH_SQL),
    (outlet_jobs.orphan_outlet_lines, outlets.ORPHAN_OUTLET_LINES_SQL),
    (outlet_jobs.chain_vs_independent, outlets.CHAIN_VS_INDEPENDENT_SQL),
    (outlet_jobs.outlet_cost_band_performance, outlets.OUTLET_COST_BAND_PERFORMANCE_SQL),
    (outlet_jobs.city_tier_performance, outlets.CITY_TIER_PERFORMANCE_SQL),
    (outlet_jobs.outlet_closure_impact, outlets.OUTLET_CLOSURE_IMPACT_SQL),
    (outlet_jobs.cuisine_mix_by_city_tier, outlets.CUISINE_MIX_BY_CITY_TIER_SQL),
    (outlet_jobs.outlet_rating_after_rename, outlets.OUTLET_RATING_AFTER_RENAME_SQL),
    (outlet_jobs.join_consistency_check, consistency.JOIN_CONSISTENCY_CHECK_SQL),
    (star_jobs.build_star, star.BUILD_STAR_SQL),
]


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, data_root, table_set, job, sql):
    source = f"{data_root}/{table_set}"
    assert_same_rows(job(spark, source), duck_connection(source), sql)


def test_current_rows_of_history_equal_current_outlets(spark, data_root):
    source = f"{data_root}/odd"
    history = outlet_jobs.outlet_history(spark, source).where("is_current").select(
        "outlet_id", "restaurant_name", "cost_for_two", "cuisines", "is_open")
    current = outlet_jobs.current_outlets(spark, source).select(
        "outlet_id", "restaurant_name", "cost_for_two", "cuisines", "is_open")
    assert normalized(history.collect()) == normalized(current.collect())


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_stored_star_joins_back_to_clean_lines(spark, data_root, scratch, table_set):
    source = f"{data_root}/{table_set}"
    raw = spark.read.parquet(f"{source}/dish_orders.parquet")
    loaded = star_jobs.load_star(spark, raw, f"{scratch}/star")
    stored = read_star(spark, f"{scratch}/star")
    view = star.star_view(stored["fact_orders"], {n: stored[n] for n in stored.tables})
    cols = ["line_id", "order_date", "state", "city", "location", "restaurant_name",
            "category", "dish_name", "price_inr", "rating", "rating_count"]
    got = normalized(view.select(*cols).collect())
    want = normalized(duck_connection(source).execute(
        f"SELECT {', '.join(cols)} FROM ({CLEAN_ORDER_LINES_SQL})").fetchall())
    assert got == want
    # views are registered for SQL use
    assert spark.sql("SELECT count(*) FROM fact_orders").first()[0] == len(want)
    assert loaded["fact_orders"].count() == len(want)


def test_dimension_ids_are_stable_and_unique(spark, data_root):
    source = f"{data_root}/sf0.01"
    first = star_jobs.build_dim_dish(spark, source)
    again = star.build_dim_dish(clean_lines(spark, source).repartition(3))
    assert normalized(first.collect()) == normalized(again.collect())
    assert first.select(F.count_distinct("dish_id")).first()[0] == first.count()


def test_load_fails_on_colliding_ids(spark):
    dims = {d.name: spark.createDataFrame(
        [(1, "a"), (1, "b")], f"{d.id_column} long, k string") for d in star.DIMENSIONS[:1]}
    dim = star.Dimension("dim_x", dims["dim_date"].columns[0], ("k",))
    problems = star.dimension_problems(dims["dim_date"], dim).first()
    assert problems["duplicate_ids"] == 2 and problems["duplicate_natural_keys"] == 0


DIM_SQL = {
    "build_dim_date": """SELECT DISTINCT order_date, CAST(year(order_date) AS INTEGER) AS year,
        CAST(quarter(order_date) AS INTEGER) AS quarter, CAST(month(order_date) AS INTEGER) AS month,
        monthname(order_date) AS month_name, CAST(isodow(order_date) AS INTEGER) AS weekday,
        dayname(order_date) AS weekday_name FROM clean_lines""",
    "build_dim_location": "SELECT DISTINCT state, city, location FROM clean_lines",
    "build_dim_restaurant": "SELECT DISTINCT restaurant_name FROM clean_lines",
    "build_dim_category": "SELECT DISTINCT category FROM clean_lines",
    "build_dim_dish": "SELECT DISTINCT dish_name FROM clean_lines",
}


@pytest.mark.parametrize("name", sorted(DIM_SQL))
def test_dimension_attributes_and_unique_ids(spark, data_root, name):
    from thali.operators.cleaning import CLEAN_LINES_CTE
    source = f"{data_root}/odd"
    dim = getattr(star_jobs, name)(spark, source)
    id_column = dim.columns[0]
    assert id_column.endswith("_id")
    assert dim.select(F.count_distinct(id_column)).first()[0] == dim.count()
    assert_same_rows(dim.drop(id_column), duck_connection(source),
                     CLEAN_LINES_CTE + DIM_SQL[name])


def test_fact_ids_match_dimension_ids(spark, data_root):
    source = f"{data_root}/odd"
    fact = star_jobs.build_fact_orders(spark, source)
    for dim in star.DIMENSIONS:
        table = getattr(star_jobs, "build_" + dim.name)(spark, source)
        assert fact.join(table, dim.id_column, "left_anti").count() == 0
    date_ids = star_jobs.build_dim_date(spark, source).where(
        F.col("date_id") != F.date_format("order_date", "yyyyMMdd").cast("int"))
    assert date_ids.count() == 0
