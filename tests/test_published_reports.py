"""Reports computed from a stored star equal those computed from raw rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import duck_connection, normalized
from thali.__main__ import main
from thali.operators import concentration, kpis, menu, trends
from thali.operators.kpis import sliced_kpis
from thali.operators.star import star_lines
from thali.plans import incremental
from thali.plans.published import PUBLISHED, publish_reports, star_report
from thali.plans.star import load_star
from thali.sources.schemas import DISH_ORDERS
from thali.sources.snapshots import SnapshotStore
from thali.sources.star_store import read_star
from thali.sources.tables import read_table

REPORT_SQL = {
    "total_orders": kpis.TOTAL_ORDERS_SQL,
    "total_revenue": kpis.TOTAL_REVENUE_SQL,
    "avg_dish_price": kpis.AVG_DISH_PRICE_SQL,
    "avg_rating": kpis.AVG_RATING_SQL,
    "high_rating_percentage": kpis.HIGH_RATING_PERCENTAGE_SQL,
    "mom_order_growth": trends.MOM_ORDER_GROWTH_SQL,
    "mom_revenue_growth": trends.MOM_REVENUE_GROWTH_SQL,
    "cuisine_performance": menu.CUISINE_PERFORMANCE_SQL,
    "restaurant_pareto": concentration.RESTAURANT_PARETO_SQL,
}


def test_star_reports_match_reference_sql(spark, data_root, scratch):
    source = f"{data_root}/odd"
    loaded = load_star(spark, read_table(spark, source, "dish_orders"), f"{scratch}/star")
    numbers = publish_reports(spark, f"{scratch}/star", f"{scratch}/reports")
    assert set(REPORT_SQL) == set(PUBLISHED)
    for name, sql in REPORT_SQL.items():
        report = star_report(loaded, name)
        assert not any("dish_orders" in path for path in report.inputFiles())
        want = duck_connection(source).execute(sql).fetchall()
        assert normalized(spark.read.parquet(f"{scratch}/reports/{name}").collect()) == normalized(want), name
    assert numbers.groupBy("report", "item", "measure").count().where("count > 1").isEmpty()
    total = numbers.where(F.col("report") == "total_orders").first()
    assert (total["item"], total["measure"]) == ("all", "total_orders")


def test_reports_on_a_star_that_grows_equal_those_of_a_full_load(spark, data_root, scratch):
    source = f"{data_root}/odd"
    raw, batches = read_table(spark, source, "dish_orders"), read_table(spark, source, "load_batches")
    listed = batches.orderBy(F.desc("received_at")).offset(2)
    store = SnapshotStore(spark, f"{scratch}/growing")
    assert incremental.load_files(spark, store, raw, listed, files_per_run=-(-listed.count() // 3)) == 3
    full = load_star(spark, raw.join(listed, "batch_id", "left_semi"), f"{scratch}/full")
    growing = read_star(spark, f"{scratch}/growing")
    for name in PUBLISHED:
        assert normalized(star_report(growing, name).collect()) == normalized(star_report(full, name).collect()), name

    aside = incremental.read_loaded(store, incremental.UNLISTED, DISH_ORDERS)
    unlisted = raw.join(listed, "batch_id", "left_anti")
    assert normalized(aside.collect()) == normalized(unlisted.select(*aside.columns).collect())
    assert incremental.load_files(spark, store, raw, listed) == 0
    assert incremental.read_loaded(store, incremental.UNLISTED, DISH_ORDERS).count() == unlisted.count() > 0

    assert main(["slice", f"{scratch}/growing", "--stored-star", "--by", "state", "--where", "category <> 'Pizza'",
                 "--out", f"{scratch}/slice"]) == 0
    want = sliced_kpis(star_lines(full["fact_orders"], full.tables, ["state", "category", "price_inr", "rating"]),
                       ["state"], "category <> 'Pizza'")
    assert normalized(spark.read.parquet(f"{scratch}/slice").collect()) == normalized(want.collect())
