"""Incremental loads: any split into runs, with stops, equals one full load."""

from __future__ import annotations

import pytest

from tests.compare import normalized
from thali.plans import incremental
from thali.plans.star import load_star
from thali.sources.schemas import DISH_ORDERS
from thali.sources.snapshots import SnapshotStore
from thali.sources.star_store import STAR_TABLES, read_star


def _inputs(spark, source):
    raw = spark.read.schema(DISH_ORDERS).parquet(f"{source}/dish_orders.parquet")
    batches = spark.read.parquet(f"{source}/load_batches.parquet")
    listed = raw.join(batches.select("batch_id"), "batch_id", "left_semi")
    return raw, batches, listed


def _assert_same_star(spark, store, full_root):
    full = read_star(spark, full_root)
    for name in STAR_TABLES:
        want = full[name]
        got = incremental.read_loaded(store, name, want.schema).select(*want.columns)
        assert normalized(got.collect()) == normalized(want.collect()), name


@pytest.mark.parametrize("files_per_run", [1, 2, 100])
def test_any_split_equals_full_load(spark, data_root, scratch, files_per_run):
    source = f"{data_root}/sf0.001"
    raw, batches, listed = _inputs(spark, source)
    load_star(spark, listed, f"{scratch}/full")
    store = SnapshotStore(spark, f"{scratch}/inc")
    incremental.load_files(spark, store, raw, batches, files_per_run=files_per_run)
    _assert_same_star(spark, store, f"{scratch}/full")
    log = [b for b, _, _ in store.latest().log]
    assert sorted(log) == sorted(r.batch_id for r in batches.collect())


def test_stop_restart_and_failed_commit(spark, data_root, scratch, monkeypatch):
    source = f"{data_root}/odd"
    raw, batches, listed = _inputs(spark, source)
    load_star(spark, listed, f"{scratch}/full")
    store = SnapshotStore(spark, f"{scratch}/inc")
    assert incremental.load_files(spark, store, raw, batches, files_per_run=4, max_runs=2) == 2
    # a run that dies just before its commit leaves no trace
    real_commit = SnapshotStore.commit

    def failing_commit(self, *args, **kwargs):
        raise RuntimeError("stopped before commit")

    monkeypatch.setattr(SnapshotStore, "commit", failing_commit)
    with pytest.raises(RuntimeError):
        incremental.load_files(spark, store, raw, batches, files_per_run=5)
    monkeypatch.setattr(SnapshotStore, "commit", real_commit)
    assert store.latest().version == 2
    incremental.load_files(spark, store, raw, batches, files_per_run=7)
    _assert_same_star(spark, store, f"{scratch}/full")
    log = [b for b, _, _ in store.latest().log]
    assert len(log) == len(set(log)) == batches.count()
    assert incremental.load_files(spark, store, raw, batches) == 0


def test_monthly_report_matches_full_recompute(spark, data_root, scratch):
    source = f"{data_root}/odd"
    raw, batches, listed = _inputs(spark, source)
    store = SnapshotStore(spark, f"{scratch}/inc")
    incremental.load_files(spark, store, raw, batches, files_per_run=6, with_report=True)
    report = incremental.read_loaded(store, incremental.REPORT, incremental.REPORT_SCHEMA)
    load_star(spark, listed, f"{scratch}/full")
    fact = read_star(spark, f"{scratch}/full")["fact_orders"]
    from pyspark.sql import functions as F
    want = fact.groupBy("year", ((F.col("date_id") / 100).cast("int") % 100).alias("month")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("price_inr").cast("decimal(22,2)").alias("total_revenue"))
    assert normalized(report.collect()) == normalized(want.collect())
