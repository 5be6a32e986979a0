"""Streaming dish lines: current clean lines, quarantine and daily KPIs.

Every micro-batch resolves the latest version of the lines it touches
against the stored latest versions, adds the clean lines, moves lines whose
latest version is invalid to the quarantine, and recomputes the daily orders
and revenue of every order date it touched, however late the line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thali.functions.calendar import date_id, month_part, utc_date
from thali.operators.cleaning import LATE_AFTER_DAYS, _finish_clean, latest_versions, validate
from thali.sources.schemas import CLEAN_LINES, CLEAN_COLUMNS, DISH_ORDERS, REVENUE
from thali.sources.snapshots import Snapshot, SnapshotStore, add_piece, line_changes, upsert
from thali.streaming.runner import file_stream, run_merge_stream

VERSIONS = "latest_versions"
CURRENT = "current_lines"
QUARANTINE = "quarantine"
DAILY = "daily_kpis"

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("reasons", T.ArrayType(T.StringType())),
])
DAILY_SCHEMA = T.StructType([
    T.StructField("order_date", T.DateType()),
    T.StructField("total_orders", T.LongType()),
    T.StructField("total_revenue", REVENUE),
])


def _month() -> F.Column:
    return month_part(date_id("order_date"))


def merge_lines(store: SnapshotStore, with_daily: bool):
    """The micro-batch merge for the line stream."""
    def merge(batch: DataFrame, snap: Snapshot, version: int, parts: dict) -> None:
        changes = line_changes(store, snap, VERSIONS, DISH_ORDERS, batch)
        resolved = latest_versions(changes.previous.unionByName(changes.repeated)).select(*DISH_ORDERS.fieldNames())
        merged = add_piece(store, snap, parts, VERSIONS, changes.single.unionByName(resolved), changes.replaced)
        checked = validate(merged)
        clean = add_piece(store, snap, parts, CURRENT, _finish_clean(checked.where(F.size("reasons") == 0)).select(
            *CLEAN_COLUMNS), changes.replaced)
        add_piece(store, snap, parts, QUARANTINE, checked.where(F.size("reasons") > 0).select(
            *QUARANTINE_SCHEMA.fieldNames()), changes.replaced)
        if with_daily:
            dates = changes.previous.select("order_date").union(clean.select("order_date")) \
                .where(F.col("order_date").isNotNull()).distinct()
            dates = store.stage(dates, "dates", version)
            months = sorted({r.p for r in dates.select(_month().alias("p")).distinct().collect()})
            now = store.read(Snapshot(version, parts, snap.log), CURRENT, CLEAN_LINES)
            # broadcast: at most one row per calendar date
            daily = now.join(F.broadcast(dates), "order_date", "left_semi").groupBy(
                "order_date").agg(F.count(F.lit(1)).alias("total_orders"),
                                  F.sum("price_inr").cast(REVENUE).alias("total_revenue"))
            upsert(store, snap, parts, version, DAILY, DAILY_SCHEMA, ["order_date"], _month(),
                   daily, removed_keys=dates, old_parts=months)
    return merge


def stream_lines(spark: SparkSession, folder: str, pattern: str, root: str,
                 max_files_per_trigger: int | None = None, with_daily: bool = True
                 ) -> SnapshotStore:
    """Stream the export files in ``folder`` into the store at ``root``."""
    store = SnapshotStore(spark, root)
    stream = file_stream(spark, folder, DISH_ORDERS, pattern, max_files_per_trigger)
    run_merge_stream(stream, store, f"{store.root}/_checkpoint", merge_lines(store, with_daily),
                     "dish_lines")
    return store


def current_lines(store: SnapshotStore) -> DataFrame:
    """The current clean lines kept by the stream."""
    return store.read(store.latest(), CURRENT, CLEAN_LINES).select(*CLEAN_COLUMNS)


def daily_kpis(store: SnapshotStore) -> DataFrame:
    """Daily orders and revenue kept by the stream."""
    return store.read(store.latest(), DAILY, DAILY_SCHEMA)


# Arrival monitoring -------------------------------------------------------

ARRIVALS = "arrivals"
ARRIVALS_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("line_id", T.LongType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("late_rows", T.LongType()),
])


def merge_arrivals(store: SnapshotStore):
    """Micro-batch merge adding row and late counts per (hour, line).

    Spark's streaming aggregation cannot count distinct lines exactly, and a
    watermark would drop rows exported late; keeping counts per (hour, line)
    in the store gives exact distinct lines and keeps every row.
    """
    def merge(batch: DataFrame, snap: Snapshot, version: int, parts: dict) -> None:
        late = F.datediff(utc_date("ingested_at"), F.col("order_date")) > LATE_AFTER_DAYS
        hour = F.window("ingested_at", "1 hour")
        counts = batch.groupBy(hour.alias("w"), "line_id").agg(
            F.count(F.lit(1)).alias("row_count"), F.count_if(late).alias("late_rows"))
        counts = counts.select(F.col("w.start").alias("window_start"),
                               F.col("w.end").alias("window_end"), "line_id", "row_count",
                               "late_rows")
        keys = ["window_start", "line_id"]
        day = F.date_format("window_start", "yyyy-MM-dd")
        counts = store.stage(counts, "counts", version)
        days = sorted({r.p for r in counts.select(day.alias("p")).distinct().collect()})
        old = store.read(snap, ARRIVALS, ARRIVALS_SCHEMA, days).join(
            counts.select(*keys), keys, "left_semi")
        combined = old.unionByName(counts).groupBy("window_start", "window_end", "line_id").agg(
            F.sum("row_count").cast("long").alias("row_count"),
            F.sum("late_rows").cast("long").alias("late_rows"))
        combined = store.stage(combined, "combined", version)
        upsert(store, snap, parts, version, ARRIVALS, ARRIVALS_SCHEMA, keys, day, combined,
               old_parts=days)
    return merge


def stream_arrivals(spark: SparkSession, folder: str, pattern: str, root: str,
                    max_files_per_trigger: int | None = None) -> SnapshotStore:
    """Stream export rows into hourly arrival counts at ``root``."""
    store = SnapshotStore(spark, root)
    stream = file_stream(spark, folder, DISH_ORDERS, pattern, max_files_per_trigger)
    run_merge_stream(stream, store, f"{store.root}/_checkpoint", merge_arrivals(store),
                     "arrivals")
    return store


def arrival_windows(store: SnapshotStore) -> DataFrame:
    """Rows, distinct lines and late rows per hourly window."""
    per_line = store.read(store.latest(), ARRIVALS, ARRIVALS_SCHEMA)
    return per_line.groupBy("window_start", "window_end").agg(
        F.sum("row_count").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("late_rows").cast("long").alias("late_rows"))


# Reference SQL over the raw tables for what the streams end with.

def _daily_sql() -> str:
    from thali.operators.cleaning import CLEAN_LINES_CTE
    return CLEAN_LINES_CTE + """
SELECT order_date, CAST(count(*) AS BIGINT) AS total_orders,
       CAST(sum(price_inr) AS DECIMAL(22,2)) AS total_revenue
FROM clean_lines GROUP BY order_date"""


STREAM_DAILY_KPIS_SQL = _daily_sql()

STREAM_ARRIVAL_WINDOWS_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, ingested_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, ingested_at) + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT line_id) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE CAST(timezone('UTC', ingested_at) AS DATE)
                             - order_date > {LATE_AFTER_DAYS}) AS BIGINT) AS late_rows
FROM dish_orders GROUP BY 1, 2"""
