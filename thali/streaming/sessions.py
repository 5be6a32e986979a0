"""Streaming baskets into sittings: runs of a customer's baskets with short breaks.

Each micro-batch is joined to the sessions that were still open.  Those that
ended longer ago than a break may last can't be joined by a later basket, as
baskets arrive in the order they were placed; they are written once and not
read again.  So a batch costs its own rows and the customers now ordering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thali.sources.schemas import BASKETS
from thali.sources.snapshots import WHOLE, Snapshot, SnapshotStore
from thali.streaming.runner import file_stream, run_merge_stream

OPEN = "open_sessions"
CLOSED = "closed_sessions"
BREAK_MINUTES = 60
SESSIONS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()),
    T.StructField("baskets", T.LongType()),
])


def joined_sessions(pieces: DataFrame, break_minutes: int = BREAK_MINUTES) -> DataFrame:
    """Sessions made of ``pieces`` (sessions or single baskets) at most ``break_minutes`` apart."""
    order = Window.partitionBy("customer_id").orderBy("session_start", "session_end")
    last_end = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = last_end.isNull() | (F.col("session_start") > last_end + F.make_dt_interval(mins=F.lit(break_minutes)))
    numbered = pieces.withColumn("starts", starts.cast("int")).withColumn(
        "session", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("customer_id", "session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("baskets").cast("long").alias("baskets")).select(*SESSIONS.fieldNames())


def merge_baskets(store: SnapshotStore, break_minutes: int = BREAK_MINUTES):
    """Micro-batch merge of baskets into open and closed sessions."""
    def merge(batch: DataFrame, snap: Snapshot, version: int, parts: dict) -> None:
        placed = batch.where("customer_id IS NOT NULL AND placed_at IS NOT NULL").select(
            "customer_id", F.col("placed_at").alias("session_start"), F.col("placed_at").alias("session_end"),
            F.lit(1).cast("long").alias("baskets"))
        sessions = store.stage(joined_sessions(store.read(snap, OPEN, SESSIONS).unionByName(placed), break_minutes),
                               "sessions", version)
        latest = batch.agg(F.max("placed_at").alias("t")).first()["t"]
        if latest is None:
            return
        is_open = F.col("session_end") + F.make_dt_interval(mins=F.lit(break_minutes)) >= F.lit(latest)
        parts[OPEN] = store.write_parts(sessions.where(is_open), OPEN, version, None)
        done = store.write_parts(sessions.where(~is_open), CLOSED, version, None)
        parts.setdefault(CLOSED, {})[str(version)] = done[WHOLE]
    return merge


def stream_sessions(spark: SparkSession, folder: str, pattern: str, root: str,
                    max_files_per_trigger: int | None = None) -> SnapshotStore:
    """Stream the basket files in ``folder`` into the sessions at ``root``."""
    store = SnapshotStore(spark, root)
    stream = file_stream(spark, folder, BASKETS, pattern, max_files_per_trigger)
    run_merge_stream(stream, store, f"{store.root}/_checkpoint", merge_baskets(store), "ordering_sessions")
    return store


def all_sessions(store: SnapshotStore) -> DataFrame:
    """Closed sessions and those still open."""
    snap = store.latest()
    return store.read(snap, CLOSED, SESSIONS).unionByName(store.read(snap, OPEN, SESSIONS))


# Reference SQL over the whole table.
STREAM_ORDERING_SESSIONS_SQL = f"""
WITH placed AS (
  SELECT customer_id, placed_at, placed_at > lag(placed_at) OVER (PARTITION BY customer_id ORDER BY placed_at)
         + INTERVAL {BREAK_MINUTES} MINUTE AS starts
  FROM baskets WHERE customer_id IS NOT NULL),
numbered AS (SELECT *, sum(CASE WHEN starts THEN 1 ELSE 0 END) OVER (
    PARTITION BY customer_id ORDER BY placed_at) AS session FROM placed)
SELECT customer_id, min(placed_at) AS session_start, max(placed_at) AS session_end, count(*) AS baskets
FROM numbered GROUP BY customer_id, session"""
