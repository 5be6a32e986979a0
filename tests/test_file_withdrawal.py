"""Withdrawing files leaves the star that a load without them would build."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import normalized
from thali.operators.cleaning import latest_versions
from thali.plans import withdrawal
from thali.plans.star import load_star
from thali.plans.withdrawal import withdraw_files
from thali.sources.schemas import DISH_ORDERS
from thali.sources.star_store import STAR_TABLES, read_star
from thali.sources.tables import read_table


def test_withdrawn_files_leave_no_trace(spark, data_root, scratch):
    raw = read_table(spark, f"{data_root}/odd", "dish_orders")
    files = raw.select("batch_id").distinct().where("batch_id % 3 = 0")
    loaded = load_star(spark, raw, f"{scratch}/loaded")
    result = withdraw_files(loaded, raw, files, f"{scratch}/corrected")
    load_star(spark, raw.join(files, "batch_id", "left_anti"), f"{scratch}/wanted")
    got, want = read_star(spark, f"{scratch}/corrected"), read_star(spark, f"{scratch}/wanted")
    for name in STAR_TABLES:
        columns = want[name].columns
        assert normalized(got[name].select(*columns).collect()) == normalized(want[name].collect()), name
    assert result.count() > 0 and result.where("in_star").join(files, "batch_id", "left_semi").isEmpty()


def test_export_rows_do_not_move_to_find_earlier_versions(spark, scratch, monkeypatch):
    # made-up rows: file 1 brings 20,000 lines, ten of which file 0 had brought before
    text = {f.name: F.lit("x") for f in DISH_ORDERS.fields if f.dataType.typeName() == "string"}
    given = text | {"line_id": F.col("id") % 20_000, "batch_id": F.when(F.col("id") < 20_000, 1).otherwise(0),
                    "ingested_at": F.timestamp_seconds(100_000 - F.col("id")), "order_date": F.lit("1970-01-01"),
                    "price_inr": F.lit(1)}
    spark.range(20_010).select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in DISH_ORDERS.fields]) \
        .write.parquet(f"{scratch}/dish_orders.parquet")
    raw = read_table(spark, scratch, "dish_orders")
    loaded, plans = load_star(spark, raw, f"{scratch}/loaded"), []

    def planned(others):
        plans.append(others._jdf.queryExecution().executedPlan().toString())
        return latest_versions(others)

    monkeypatch.setattr(withdrawal, "latest_versions", planned)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        result = withdraw_files(loaded, raw, spark.createDataFrame([(1,)], "batch_id long"), f"{scratch}/corrected")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(plans) == 1 and "SortMergeJoin" not in plans[0], plans
    assert result.count() == 20_000 and result.where("in_star AND batch_id = 0").count() == 10
