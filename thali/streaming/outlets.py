"""Streaming outlet changes into the current outlet table and its history.

The store starts from the outlet listing.  Each micro-batch adds its new
change events (re-sent copies and unknown outlets dropped) to the stored
events and recomputes, for the outlets it touched only, their current row
and their whole history from the listing and all of their events.  An event
arriving late with an earlier ``changed_at`` therefore lands in its place
in time and never overrides a later event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thali.operators.outlets import CURRENT_COLUMNS, current_outlets, outlet_history
from thali.sources.schemas import OUTLET_CHANGES, OUTLETS
from thali.sources.snapshots import Snapshot, SnapshotStore, upsert
from thali.streaming.runner import file_stream, run_merge_stream

EVENTS = "outlet_events"
CURRENT = "current_outlets"
HISTORY = "outlet_history"
LISTING = "outlet_listing"
OUTLETS_PER_BUCKET = 20_000


def _bucket(snap: Snapshot, listing: DataFrame) -> F.Column:
    """Partition of an outlet, named ``<bucket>-<number of buckets>``.

    The number follows the listing when the store starts, and the names of the
    stored partitions keep it from then on.
    """
    stored = next(iter(snap.parts.get(CURRENT, ())), None)
    count = int(stored.split("-")[1]) if stored else max(1, -(-listing.count() // OUTLETS_PER_BUCKET))
    return F.concat_ws("-", F.pmod("outlet_id", F.lit(count)), F.lit(count))


def merge_changes(store: SnapshotStore, listing: DataFrame):
    """Micro-batch merge of outlet change events."""
    def merge(batch: DataFrame, snap: Snapshot, version: int, parts: dict) -> None:
        bucket = _bucket(snap, listing)
        known = batch.dropDuplicates(["change_id"]).join(
            listing.select("outlet_id"), "outlet_id", "left_semi")
        fresh = known.join(store.read(snap, EVENTS, OUTLET_CHANGES).select("change_id"),
                           "change_id", "left_anti").select(*OUTLET_CHANGES.fieldNames())
        fresh = store.stage(fresh, "events", version)
        buckets = sorted({r.p for r in fresh.select(bucket.alias("p")).distinct().collect()})
        if not buckets:
            return
        upsert(store, snap, parts, version, EVENTS, OUTLET_CHANGES, ["change_id"], bucket,
               fresh, old_parts=[])
        touched = fresh.select("outlet_id").distinct()
        events = store.read(Snapshot(version, parts, snap.log), EVENTS, OUTLET_CHANGES, buckets) \
            .join(touched, "outlet_id", "left_semi")
        outlets = listing.join(touched, "outlet_id", "left_semi")
        current = current_outlets(outlets, events)
        upsert(store, snap, parts, version, CURRENT, current.schema, ["outlet_id"], bucket,
               current, old_parts=buckets)
        history = outlet_history(outlets, events)
        upsert(store, snap, parts, version, HISTORY, history.schema, ["outlet_id"], bucket,
               history, old_parts=buckets)
    return merge


def start_from_listing(store: SnapshotStore, listing: DataFrame) -> None:
    """Bring the stored outlets in line with ``listing``, which is kept to compare the next one with.

    Outlets whose listing is new or has changed are worked out again from it and
    their stored events; outlets that it no longer holds go.
    """
    snap = store.latest()
    version = snap.version + 1
    parts = {k: dict(v) for k, v in snap.parts.items()}
    bucket = _bucket(snap, listing)
    listing = listing.select(*OUTLETS.fieldNames())
    before = store.read(snap, LISTING, OUTLETS)
    changed = store.stage(listing.subtract(before), "changed_listing", version)
    gone = before.select("outlet_id").join(listing, "outlet_id", "left_anti")
    if snap.version and changed.isEmpty() and gone.isEmpty():
        return
    events = store.read(snap, EVENTS, OUTLET_CHANGES).join(changed.select("outlet_id"), "outlet_id", "left_semi")
    for name, rows in ((CURRENT, current_outlets(changed, events)), (HISTORY, outlet_history(changed, events)),
                       (LISTING, changed)):
        upsert(store, snap, parts, version, name, rows.schema, ["outlet_id"], bucket, rows, removed_keys=gone)
    store.commit(version, parts, snap.log)


def apply_changes(spark: SparkSession, listing: DataFrame, changes: DataFrame, root: str) -> SnapshotStore:
    """Merge a table of change events into the outlet tables at ``root`` as one batch.

    Events merged before are skipped.
    """
    store = SnapshotStore(spark, root)
    start_from_listing(store, listing)
    snap = store.latest()
    parts = {k: dict(v) for k, v in snap.parts.items()}
    merge_changes(store, listing)(changes, snap, snap.version + 1, parts)
    store.commit(snap.version + 1, parts, snap.log)
    return store


def stream_outlet_changes(spark: SparkSession, listing: DataFrame, folder: str, pattern: str,
                          root: str, max_files_per_trigger: int | None = None) -> SnapshotStore:
    """Apply the change files in ``folder`` to the outlet tables at ``root``."""
    store = SnapshotStore(spark, root)
    start_from_listing(store, listing)
    stream = file_stream(spark, folder, OUTLET_CHANGES, pattern, max_files_per_trigger)
    run_merge_stream(stream, store, f"{store.root}/_checkpoint",
                     merge_changes(store, listing), "outlet_changes")
    return store


def current_table(store: SnapshotStore, schema) -> DataFrame:
    """The current outlet table kept by the stream."""
    return store.read(store.latest(), CURRENT, schema).select(*CURRENT_COLUMNS)


def history_table(store: SnapshotStore, schema) -> DataFrame:
    """The outlet history kept by the stream."""
    return store.read(store.latest(), HISTORY, schema)
