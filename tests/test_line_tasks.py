"""The shuffle that resolves line versions keeps its tasks small as the exports grow."""

from __future__ import annotations

from pyspark.sql import functions as F

from thali.operators import cleaning
from thali.plans import context, incremental
from thali.sources import snapshots
from thali.sources.schemas import DISH_ORDERS, LABEL_COLUMNS
from thali.sources.snapshots import SnapshotStore
from thali.streaming import lines


def _stored_lines(spark, folder, count: int):
    """Made-up export rows: every line twice, the later version with a higher price."""
    given = {"line_id": F.col("id") % count, "batch_id": F.floor(F.col("id") / count),
             "ingested_at": F.timestamp_seconds(F.col("id")), "price_inr": F.floor(F.col("id") / count) + 1}
    rows = spark.range(2 * count).select(*[
        given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in DISH_ORDERS.fields])
    rows.write.parquet(str(folder))
    return spark.read.schema(DISH_ORDERS).parquet(str(folder))


def test_more_stored_rows_get_more_tasks_of_the_same_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cleaning, "TASK_BYTES", 500)
    small = _stored_lines(spark, tmp_path / "small", 2_000)
    large = _stored_lines(spark, tmp_path / "large", 20_000)
    tasks = [cleaning.latest_versions(rows).rdd.getNumPartitions() for rows in (small, large)]
    assert tasks[1] > 4 * tasks[0] > 0
    latest = cleaning.latest_versions(large)
    assert latest.count() == 20_000
    assert latest.where("price_inr <> 2 OR batch_id <> 1").isEmpty()


def test_cleaning_moves_only_rows_of_lines_that_have_several(spark, tmp_path, monkeypatch):
    rows = _stored_lines(spark, tmp_path / "exports", 1_000).where("batch_id = 0 OR line_id < 10")
    labels = {c: F.lit(" a ") for c in LABEL_COLUMNS}
    rows = rows.withColumns({**labels, "order_date": F.lit("1970-01-01").cast("date")})
    rows = rows.withColumn("city", F.expr("CASE WHEN line_id % 5 > 0 THEN city END"))  # a fifth is rejected
    moved = []

    def counted(given):
        moved.append(given.count())
        return cleaning.latest_versions(given)

    monkeypatch.setattr(context, "latest_versions", counted)
    context.write_versions(rows, str(tmp_path / "written"))
    assert len(moved) == 1 and 20 <= moved[0] < 30
    stored = spark.read.schema(context.VALIDATED_LINES).parquet(str(tmp_path / "written"))
    kept = {(r.line_id, int(r.price_inr), r.state, r.is_valid, tuple(r.reasons)) for r in stored.collect()}
    assert kept == {(i, 2 if i < 10 else 1, "a", i % 5 > 0, () if i % 5 else ("missing_city",)) for i in range(1_000)}
    assert stored.count() == 1_000


def test_merges_resolve_versions_of_all_rows_once(spark, tmp_path, monkeypatch):
    """An incremental run and a micro-batch each shuffle their export rows once."""
    rows = _stored_lines(spark, tmp_path / "exports" / "dish_orders.parquet", 100).where("line_id >= 0")
    resolved = []

    def counted(raw):
        resolved.append(raw)
        return cleaning.latest_versions(raw)

    monkeypatch.setattr(incremental, "latest_versions", counted)
    monkeypatch.setattr(lines, "latest_versions", counted)
    files = [(b, None) for b in (0, 1)]
    store = SnapshotStore(spark, str(tmp_path / "loaded"))
    incremental.load_run(spark, store, rows, files[:1])
    incremental.load_run(spark, store, rows, files[1:])
    assert len(resolved) == 2
    kept = incremental.read_loaded(store, incremental.VERSIONS, DISH_ORDERS)
    assert kept.count() == 100 and kept.where("price_inr <> 2").isEmpty()

    lines.stream_lines(spark, str(tmp_path / "exports"), "dish_orders.parquet", str(tmp_path / "streamed"))
    assert len(resolved) == 3


def test_a_load_writes_only_what_it_brings(spark, tmp_path, monkeypatch):
    """A correction is stored as one row; the stored lines around it are not written again."""
    rows = _stored_lines(spark, tmp_path / "exports", 1_000).where("batch_id = 0 OR line_id = 7")
    monkeypatch.setattr(snapshots, "MOST_PIECES", 2)
    store = SnapshotStore(spark, str(tmp_path / "loaded"))
    incremental.load_run(spark, store, rows, [(0, None)])
    first = set(store.latest().parts[incremental.VERSIONS].values())
    incremental.load_run(spark, store, rows, [(1, None)])
    added = set(store.latest().parts[incremental.VERSIONS].values()) - first
    assert first < set(store.latest().parts[incremental.VERSIONS].values())
    assert spark.read.parquet(*added).count() == 1

    def prices():
        kept = incremental.read_loaded(store, incremental.VERSIONS, DISH_ORDERS)
        return {(r.price_inr, r.n) for r in kept.groupBy("price_inr").agg(F.count(F.lit(1)).alias("n")).collect()}

    assert prices() == {(1, 999), (2, 1)}
    # one piece too many: the current rows become one piece
    incremental.load_run(spark, store, rows, [(2, None)])
    assert len(store.latest().parts[incremental.VERSIONS]) == 1
    assert prices() == {(1, 999), (2, 1)}


def test_a_micro_batch_writes_only_what_it_brings(spark, tmp_path):
    rows = _stored_lines(spark, tmp_path / "exports", 1_000)
    incoming = tmp_path / "incoming"
    rows.where("batch_id = 0").coalesce(1).write.parquet(str(incoming))
    lines.stream_lines(spark, str(incoming), "*.parquet", str(tmp_path / "streamed"))
    rows.where("batch_id = 1 AND line_id = 7").coalesce(1).write.mode("append").parquet(str(incoming))
    store = lines.stream_lines(spark, str(incoming), "*.parquet", str(tmp_path / "streamed"))
    pieces = store.latest().parts[lines.VERSIONS]
    assert [spark.read.parquet(p).count() for _, p in sorted(pieces.items())] == [1_000, 1]
    rejected = store.read(store.latest(), lines.QUARANTINE, lines.QUARANTINE_SCHEMA)
    assert rejected.count() == 1_000 and rejected.where("batch_id = 1").count() == 1
