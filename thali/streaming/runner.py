"""Starting a file stream that merges micro-batches into a snapshot store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from thali.sources.files import is_folder
from thali.sources.snapshots import Snapshot, SnapshotStore


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, pattern: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of the Parquet files in ``folder`` whose names match ``pattern``.

    When ``pattern`` names a table stored as a folder of part files, the
    stream reads the files of that folder.
    """
    reader = spark.readStream.schema(schema)
    table = f"{folder.rstrip('/')}/{pattern}"
    if not set("*?[{") & set(pattern) and is_folder(spark, table):
        folder = table
    else:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def merged_epochs(snap: Snapshot) -> set[int]:
    """Micro-batch ids already merged into the store."""
    return {b for b, _, _ in snap.log}


def run_merge_stream(stream: DataFrame, store: SnapshotStore, checkpoint: str,
                     merge: Callable[[DataFrame, Snapshot, int, dict], None],
                     name: str) -> None:
    """Run ``stream`` over everything available, merging each micro-batch.

    ``merge(batch, snapshot, version, parts)`` updates ``parts``; the run
    then commits the new version with the micro-batch id in its log.
    """
    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        snap = store.latest()
        if epoch_id in merged_epochs(snap):
            return
        version = snap.version + 1
        rows = store.stage(batch, "batch", version)
        parts = {k: dict(v) for k, v in snap.parts.items()}
        merge(rows, snap, version, parts)
        store.commit(version, parts, list(snap.log) + [(epoch_id, None, rows.count())])

    query = (stream.writeStream.queryName(name).option("checkpointLocation", checkpoint)
             .foreachBatch(on_batch).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
