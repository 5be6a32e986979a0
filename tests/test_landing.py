"""Landing exports: every listed row once, unlisted rows set aside, re-runs idempotent."""

from __future__ import annotations

from tests.compare import assert_same_rows, duck_connection
from thali.plans import incremental
from thali.sources.landing import INGEST_DISH_ORDERS_SQL, land_exports, read_landing
from thali.sources.schemas import DISH_ORDERS


def test_landing_matches_reference_and_reruns_add_nothing(spark, data_root, scratch):
    source = f"{data_root}/odd"
    raw = spark.read.schema(DISH_ORDERS).parquet(f"{source}/dish_orders.parquet")
    batches = spark.read.parquet(f"{source}/load_batches.parquet")
    landing, rejected = f"{scratch}/landing", f"{scratch}/rejected"
    first_files = batches.orderBy("received_at").limit(5)
    land_exports(spark, raw, first_files, landing, rejected)
    landed = land_exports(spark, raw, batches, landing, rejected)
    assert_same_rows(landed, duck_connection(source), INGEST_DISH_ORDERS_SQL)
    again = land_exports(spark, raw, batches, landing, rejected)
    assert again.count() == landed.count()


def test_rows_of_unlisted_files_are_rejected(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    raw = spark.read.schema(DISH_ORDERS).parquet(f"{source}/dish_orders.parquet")
    batches = spark.read.parquet(f"{source}/load_batches.parquet")
    kept = batches.orderBy("batch_id").limit(2)
    landing, rejected = f"{scratch}/landing", f"{scratch}/rejected"
    land_exports(spark, raw, kept, landing, rejected)
    landed_ids = {r[0] for r in read_landing(spark, landing).select("batch_id").distinct().collect()}
    assert landed_ids == {r.batch_id for r in kept.collect()}
    rejected_rows = spark.read.parquet(rejected)
    assert rejected_rows.count() + read_landing(spark, landing).count() == raw.count()
    assert rejected_rows.join(kept, "batch_id", "left_semi").count() == 0


def test_incremental_reference_sql(spark, data_root):
    source = f"{data_root}/sf0.001"
    con = duck_connection(source)
    assert_same_rows(incremental.incremental_star_load(spark, source), con,
                     incremental.INCREMENTAL_STAR_LOAD_SQL)
    assert_same_rows(incremental.monthly_report_refresh(spark, source), con,
                     incremental.MONTHLY_REPORT_REFRESH_SQL)
