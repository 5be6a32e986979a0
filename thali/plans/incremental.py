"""Incremental loads: new export files merged into a stored star.

Each run takes the next export files in arrival order and
  1. resolves the latest version of every line they touch against the
     stored latest versions (a later file may carry an older version),
  2. adds the new versions and fact rows as a piece of their own and lists
     the stored rows that they replace,
  3. appends new dimension rows and drops rows no fact row uses any more
     (ids are hashes of natural keys, so existing ids never change),
  4. optionally recomputes the monthly report for the months touched,
  5. commits everything, with the file log, as one snapshot version.
After all files are loaded the tables equal a full load of the same rows,
however the files were split into runs and however often a run stopped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thali.functions.calendar import date_id, month_part
from thali.operators import star
from thali.operators.cleaning import clean_versions, latest_versions
from thali.plans.star import StarLoadError
from thali.session import new_work_path
from thali.sources.schemas import DISH_ORDERS, FACT_ORDERS
from thali.sources.snapshots import Snapshot, SnapshotStore, add_piece, line_changes
from thali.sources.tables import read_table

VERSIONS = "latest_versions"
FACT = "fact_orders"
REPORT = "monthly_report"
UNLISTED = "unlisted_rows"
REPORT_SCHEMA = T.StructType([
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("total_orders", T.LongType()),
    T.StructField("total_revenue", T.DecimalType(22, 2)),
])


def _month() -> F.Column:
    return month_part(date_id("order_date"))


def _line_counts(clean: DataFrame, dim: star.Dimension, sign: int) -> DataFrame:
    """The natural keys of ``dim`` in ``clean`` lines, each line counting as ``sign``."""
    return clean.select(*dim.natural_key, F.lit(sign).cast("long").alias("lines"))


def pending_files(spark: SparkSession, store: SnapshotStore, batches: DataFrame) -> list[tuple]:
    """Listed export files not yet logged, in (received_at, batch_id) order."""
    done = {b for b, _, _ in store.latest().log}
    ordered = batches.select("batch_id", "received_at").orderBy("received_at", "batch_id")
    return [(r.batch_id, r.received_at) for r in ordered.collect() if r.batch_id not in done]


def load_run(spark: SparkSession, store: SnapshotStore, raw: DataFrame,
             files: list[tuple], with_report: bool = False) -> int:
    """Merge the rows of ``files`` into the stored tables as one atomic run."""
    snap = store.latest()
    version = snap.version + 1
    ids = spark.createDataFrame([(b,) for b, _ in files], "batch_id long")
    # exports are written file by file, so the range lets the scan skip most of the others
    span = F.col("batch_id").between(min(b for b, _ in files), max(b for b, _ in files))
    # broadcast: one id for each file of the run, so the export rows stay where they are read
    rows = raw.where(span).join(F.broadcast(ids), "batch_id", "left_semi").select(*DISH_ORDERS.fieldNames())
    parts = {name: dict(by_part) for name, by_part in snap.parts.items()}

    # 1. latest versions: only lines with several rows are resolved
    changes = line_changes(store, snap, VERSIONS, DISH_ORDERS, rows)
    resolved = latest_versions(changes.previous.unionByName(changes.repeated)).select(*DISH_ORDERS.fieldNames())
    merged = add_piece(store, snap, parts, VERSIONS, changes.single.unionByName(resolved), changes.replaced)
    # validation is a projection over the stored versions, so it is cheap to repeat
    old_clean = clean_versions(changes.previous)
    new_clean = clean_versions(merged)

    # 2. their fact rows
    add_piece(store, snap, parts, FACT, star.build_fact_orders(new_clean), changes.replaced)

    # 3. dimensions: fact rows per id change by the touched lines only, so
    #    per-id line counts updated by deltas tell which rows to add or drop
    #    without scanning the fact
    for dim in star.DIMENSIONS:
        ref_schema = _line_counts(new_clean, dim, 1).schema
        refs = (store.read(snap, f"refs_{dim.name}", ref_schema)
                .unionByName(_line_counts(new_clean, dim, 1))
                .unionByName(_line_counts(old_clean, dim, -1))
                .groupBy(*dim.natural_key).agg(F.sum("lines").cast("long").alias("lines"))
                .where(F.col("lines") > 0))
        parts[f"refs_{dim.name}"] = store.write_parts(refs, f"refs_{dim.name}", version, None)
        stored_refs = store.read(_with(snap, parts), f"refs_{dim.name}", ref_schema)
        parts[dim.name] = store.write_parts(star.DIMENSION_BUILDERS[dim.name](stored_refs), dim.name, version, None)
    dims = {d.name: store.read(_with(snap, parts), d.name, star.DIMENSION_BUILDERS[d.name](
        new_clean).schema) for d in star.DIMENSIONS}
    problems = reduce(DataFrame.unionByName, [
        star.dimension_problems(dims[d.name], d) for d in star.DIMENSIONS]).where(
        (F.col("duplicate_natural_keys") > 0) | (F.col("duplicate_ids") > 0)).collect()
    if problems:
        raise StarLoadError(f"dimension key problems: {[r.asDict() for r in problems]}")

    # 4. monthly report for touched months
    if with_report:
        months = sorted({r.p for r in old_clean.select(_month().alias("p")).unionByName(
            new_clean.select(_month().alias("p"))).distinct().collect()})
        month = (F.floor(F.col("date_id") / 100) % 100).cast("int").alias("month")
        recomputed = store.read(_with(snap, parts), FACT, FACT_ORDERS).where(month_part("date_id").isin(months)).groupBy(
            "year", month).agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("price_inr").cast("decimal(22,2)").alias("total_revenue"))
        written = store.write_parts(recomputed, REPORT, version,
                                    (F.col("year") * 100 + F.col("month")).cast("string"))
        live = parts.setdefault(REPORT, {})
        for p in months:
            live.pop(p, None)
        live.update(written)

    # 5. log the files of this run and commit
    per_file = rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n")).collect()
    counts = {r.batch_id: r.n for r in per_file}
    log = list(snap.log) + [(b, at, int(counts.get(b, 0))) for b, at in files]
    store.commit(version, parts, log)
    return version


def _with(snap: Snapshot, parts: dict) -> Snapshot:
    return Snapshot(snap.version, parts, snap.log)


def set_aside_unlisted(store: SnapshotStore, raw: DataFrame, batches: DataFrame) -> None:
    """Keep the rows of export files that ``batches`` doesn't list in a table of their own.

    Each such file is stored once.  If it is listed later, its rows are loaded
    like any other's and stay here as well.
    """
    snap = store.latest()
    stored = store.read(snap, UNLISTED, DISH_ORDERS).select("batch_id").distinct()
    files = (raw.select("batch_id").distinct().join(batches, "batch_id", "left_anti")
             .join(stored, "batch_id", "left_anti").select("batch_id"))
    files = store.stage(files, "unlisted_files", snap.version + 1)
    if files.isEmpty():
        return
    rows = raw.join(files, "batch_id", "left_semi").select(*DISH_ORDERS.fieldNames())
    parts = {name: dict(by_part) for name, by_part in snap.parts.items()}
    folder = store.write_parts(rows, UNLISTED, snap.version + 1, None)
    parts.setdefault(UNLISTED, {})[str(snap.version + 1)] = next(iter(folder.values()))
    store.commit(snap.version + 1, parts, snap.log)


def load_files(spark: SparkSession, store: SnapshotStore, raw: DataFrame, batches: DataFrame,
               files_per_run: int | None = None, max_runs: int | None = None,
               with_report: bool = False) -> int:
    """Load pending export files in arrival order, ``files_per_run`` at a time.

    Files already in the log are skipped, so calling this again after a
    stop resumes where the last committed run ended.  Returns the number of
    runs made.  Rows of files that aren't listed are set aside.
    """
    set_aside_unlisted(store, raw, batches)
    pending = pending_files(spark, store, batches)
    if not pending:
        return 0
    size = files_per_run or len(pending)
    runs = 0
    for start in range(0, len(pending), size):
        if max_runs is not None and runs >= max_runs:
            break
        load_run(spark, store, raw, pending[start:start + size], with_report)
        runs += 1
    return runs


def read_loaded(store: SnapshotStore, name: str, schema) -> DataFrame:
    """Current rows of one stored table."""
    return store.read(store.latest(), name, schema)


def file_log(spark: SparkSession, store: SnapshotStore) -> DataFrame:
    """One row per loaded export file: batch_id, received_at, rows_read."""
    return spark.createDataFrame(store.latest().log,
                                 "batch_id long, received_at timestamp, rows_read long")


def _three_runs(spark: SparkSession, source_dir: str, target: str | None, with_report: bool) -> SnapshotStore:
    store = SnapshotStore(spark, target or new_work_path(spark, "incremental"))
    raw = read_table(spark, source_dir, "dish_orders")
    batches = read_table(spark, source_dir, "load_batches")
    files = batches.count()
    load_files(spark, store, raw, batches, files_per_run=max(1, -(-files // 3)),
               with_report=with_report)
    return store


def incremental_star_load(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Load the export files of ``source_dir`` in three runs; return the file log.

    The star is kept in ``target``, whose logged files are skipped.
    """
    return file_log(spark, _three_runs(spark, source_dir, target, with_report=False))


def monthly_report_refresh(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Maintain the monthly report over three runs of files; return the report.

    The report is kept in ``target``, whose logged files are skipped.
    """
    store = _three_runs(spark, source_dir, target, with_report=True)
    report = read_loaded(store, REPORT, REPORT_SCHEMA)
    return report.select("year", "month", "total_orders", "total_revenue")


# Reference SQL over the raw tables for what the loads return.
INCREMENTAL_STAR_LOAD_SQL = """
SELECT b.batch_id, b.received_at, CAST(count(d.batch_id) AS BIGINT) AS rows_read
FROM load_batches b LEFT JOIN dish_orders d USING (batch_id)
GROUP BY b.batch_id, b.received_at"""


def _monthly_report_sql() -> str:
    from thali.operators.cleaning import clean_lines_sql
    listed = "WITH " + clean_lines_sql(
        source="(SELECT * FROM dish_orders WHERE batch_id IN "
               "(SELECT batch_id FROM load_batches)) AS listed_rows")
    return listed + """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS total_orders,
       CAST(sum(price_inr) AS DECIMAL(22,2)) AS total_revenue
FROM clean_lines GROUP BY 1, 2"""


MONTHLY_REPORT_REFRESH_SQL = _monthly_report_sql()
