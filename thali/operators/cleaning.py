"""Cleaning and validation of raw dish-order export rows.

A dish line (``line_id``) may arrive several times: exact copies in one
file, re-sends in later files and corrections with changed values.  The
current version of a line is its row with the greatest ``ingested_at``, then
the greatest ``batch_id``.  Cleaning trims labels, rejects invalid current
versions and blanks out-of-range ratings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thali.functions.calendar import utc_date
from thali.functions.exact import percent_half_up, percent_sql, ratio_half_up, ratio_sql
from thali.functions.text import canonical_label, clean_label, trim_pad
from thali.sources.files import stored_bytes
from thali.sources.schemas import CLEAN_COLUMNS, DISH_ORDERS, LABEL_COLUMNS, REVENUE
from thali.sources.snapshots import marked_lines

VERSION_ORDER = ("ingested_at", "batch_id")
CONTENT_COLUMNS = tuple(
    f.name for f in DISH_ORDERS.fields if f.name not in ("line_id", *VERSION_ORDER))

# Reasons a current version is rejected, in the order they are checked.
REJECT_REASONS = (
    "missing_order_date", "future_order_date", "missing_state", "missing_city",
    "missing_location", "missing_restaurant_name", "missing_category",
    "missing_dish_name", "missing_price", "bad_price",
)

RATING_MIN, RATING_MAX = 1.0, 5.0


# Stored bytes of export rows for one task: a task sorts their rows in memory, where
# they take about ten times the space.  Very large tables get larger tasks instead of more.
TASK_BYTES = 4 << 20
MOST_TASKS = 20_000


def by_line(rows: DataFrame) -> DataFrame:
    """Rows hash-partitioned by line_id, in tasks that can sort their part in memory.

    Left to itself, Spark joins shuffle partitions up to a size that is
    measured compressed; unpacked and sorted, such a part spills to disk.
    """
    tasks = min(stored_bytes(rows) // TASK_BYTES, MOST_TASKS)
    if tasks <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition("line_id")
    return rows.repartition(tasks, "line_id")


def repeated_lines(raw: DataFrame) -> DataFrame:
    """Ids of the lines that have several rows.  Only line ids are shuffled."""
    return by_line(raw.select("line_id")).groupBy("line_id").agg(
        F.count(F.lit(1)).alias("n")).where("n > 1").select("line_id")


def latest_versions(raw: DataFrame) -> DataFrame:
    """One row per line_id: its latest version, untouched.

    A max over a struct led by (ingested_at, batch_id) picks the latest row.
    Rows are hash-partitioned by line_id first: a struct maximum cannot use
    hash-based partial aggregation, and a map-side sort of every raw row
    would cost more than the few exact copies it could drop before the
    shuffle, so each line's rows meet in one task and are sorted once.
    """
    latest = by_line(raw).groupBy("line_id").agg(
        F.max(F.struct(*VERSION_ORDER, *CONTENT_COLUMNS)).alias("v"))
    return latest.select("line_id", *[F.col("v")[c].alias(c) for c in (*VERSION_ORDER, *CONTENT_COLUMNS)])


def _reasons(trimmed: DataFrame) -> Column:
    c = F.col
    checks = [
        F.when(c("order_date").isNull(), "missing_order_date"),
        F.when(c("order_date") > utc_date("ingested_at"), "future_order_date"),
        *[F.when(c(name).isNull(), f"missing_{name}") for name in LABEL_COLUMNS],
        F.when(c("price_inr").isNull(), "missing_price"),
        F.when(c("price_inr") <= 0, "bad_price"),
    ]
    return F.array_sort(F.array_compact(F.array(*checks)))


def validated_versions(raw: DataFrame) -> DataFrame:
    """Latest versions with labels trimmed and a sorted ``reasons`` array.

    An empty array means the line is valid.
    """
    return validate(latest_versions(raw))


def validate(latest: DataFrame) -> DataFrame:
    """Trim labels and list the reasons to reject, for rows already one per line."""
    trimmed = latest.select(
        *[clean_label(c).alias(c) if c in LABEL_COLUMNS else F.col(c)
          for c in latest.columns])
    return trimmed.withColumn("reasons", _reasons(trimmed))


def _finish_clean(valid: DataFrame) -> DataFrame:
    rating_ok = F.col("rating").between(RATING_MIN, RATING_MAX)
    return valid.select(
        *[F.when(rating_ok, F.col("rating")).alias("rating") if c == "rating"
          else F.when(F.col("rating_count") >= 0, F.col("rating_count")).alias("rating_count")
          if c == "rating_count" else F.col(c)
          for c in CLEAN_COLUMNS])


def clean_versions(latest: DataFrame) -> DataFrame:
    """Valid clean lines among rows that are already one per line."""
    return _finish_clean(validate(latest).where(F.size("reasons") == 0))


def clean_order_lines(raw: DataFrame) -> DataFrame:
    """One current, valid, trimmed row per dish line.

    Running it again on its own output returns the same rows.
    """
    return clean_versions(latest_versions(raw))


def quarantine_invalid_lines(raw: DataFrame) -> DataFrame:
    """Lines whose current version is rejected, with every reason."""
    checked = validated_versions(raw)
    return checked.where(F.size("reasons") > 0).select(
        "line_id", "batch_id", "ingested_at", "reasons")


def split_versions(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean lines and rejected lines from one shared version resolution."""
    checked = validated_versions(raw)
    clean = _finish_clean(checked.where(F.size("reasons") == 0))
    rejected = checked.where(F.size("reasons") > 0).select(
        "line_id", "batch_id", "ingested_at", "reasons")
    return clean, rejected


def null_profile(raw: DataFrame) -> DataFrame:
    """Null and blank counts for every column, in one pass over the rows."""
    aggs = [F.count(F.lit(1)).alias("__total")]
    for field in raw.schema.fields:
        name = field.name
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"n__{name}"))
        if isinstance(field.dataType, T.StringType):
            aggs.append(F.count_if(trim_pad(name) == "").alias(f"b__{name}"))
    counts = raw.agg(*aggs)
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"n__{f.name}").cast("long").alias("null_count"),
            (F.col(f"b__{f.name}") if isinstance(f.dataType, T.StringType)
             else F.lit(0)).cast("long").alias("blank_count"),
            F.col("__total").cast("long").alias("total_rows"))
        for f in raw.schema.fields
    ]
    return counts.select(F.inline(F.array(*rows)))


def find_duplicate_lines(raw: DataFrame) -> DataFrame:
    """Lines exported more than once: copies, files and distinct versions.

    All three aggregation levels are keyed by supersets of line_id, so one
    hash partitioning by line_id serves them.  Only rows of lines that may
    have several are shuffled.
    """
    rows = by_line(marked_lines(raw, repeated_lines(raw)).where("marked"))
    per_file = rows.groupBy("line_id", "batch_id", *CONTENT_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"))
    per_version = per_file.groupBy("line_id", *CONTENT_COLUMNS).agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("batches"))
    per_line = per_version.groupBy("line_id").agg(
        F.sum("copies").cast("long").alias("copies"),
        F.sum("batches").cast("long").alias("batches"),
        F.count(F.lit(1)).alias("versions"))
    return per_line.where(F.col("copies") > 1).select(
        "line_id", "copies", "batches", "versions",
        (F.col("versions") > 1).alias("is_correction"))


LABEL_VARIANT_COLUMNS = ("state", "city", "restaurant_name", "category")


def label_variants(raw: DataFrame,
                   columns: tuple[str, ...] = LABEL_VARIANT_COLUMNS) -> DataFrame:
    """Labels spelled several ways that trim and lower-case to one form."""
    pairs = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))
        for c in columns])).alias("p")).select("p.*")
    pairs = pairs.where(F.col("raw_value").isNotNull())
    per_value = pairs.groupBy("column_name", "raw_value").agg(
        F.count(F.lit(1)).alias("rows"))
    per_value = per_value.withColumn("canonical", canonical_label("raw_value"))
    grouped = per_value.where(F.col("canonical").isNotNull()).groupBy(
        "column_name", "canonical").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("rows").cast("long").alias("rows"))
    return grouped.where(F.col("variants") >= 2).select(
        "column_name", "canonical", "variants", "rows")


def batch_reconciliation(batches: DataFrame, raw: DataFrame) -> DataFrame:
    """Declared against received row counts for every listed export file.

    Rows are first counted per (file, line) and then per file; the partial
    aggregation keeps a file holding a large share of rows from landing whole
    on one task.
    """
    per_line = raw.groupBy("batch_id", "line_id").agg(F.count(F.lit(1)).alias("n"))
    per_file = per_line.groupBy("batch_id").agg(
        F.sum("n").cast("long").alias("received_rows"),
        F.count(F.lit(1)).alias("distinct_lines"))
    joined = batches.join(per_file, "batch_id", "left")
    received = F.coalesce(F.col("received_rows"), F.lit(0)).cast("long")
    status = (F.when(received == 0, "missing")
              .when(F.col("declared_rows").isNull(), "unverified")
              .when(F.col("declared_rows") != received, "mismatch")
              .otherwise("ok"))
    return joined.select(
        "batch_id", "source_system", "received_at", "declared_rows",
        received.alias("received_rows"),
        F.coalesce(F.col("distinct_lines"), F.lit(0)).cast("long").alias("distinct_lines"),
        status.alias("status"))


# Lag bands in days between order date and arrival: (label, first day, last day).
LAG_BANDS = (("0-1", 0, 1), ("2-7", 2, 7), ("8-30", 8, 30), ("31-90", 31, 90), ("91+", 91, None))


def late_arrival_profile(lines: DataFrame) -> DataFrame:
    """Clean lines per arrival-lag band, with revenue and share of lines."""
    lag = F.datediff(utc_date("ingested_at"), F.col("order_date"))
    band = None
    for label, lo, hi in LAG_BANDS:
        cond = lag >= lo if hi is None else lag.between(lo, hi)
        band = F.when(cond, label) if band is None else band.when(cond, label)
    per_band = lines.where(lag >= 0).groupBy(band.alias("lag_band")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("price_inr").cast(REVENUE).alias("revenue"))
    total = lines.select(F.count(F.lit(1))).scalar()
    return per_band.select(
        "lag_band", "lines", "revenue",
        percent_half_up("lines", total).alias("line_pct"))


def _month_close(order_date: Column) -> Column:
    """Midnight UTC of the first day after the month of ``order_date``."""
    from thali.functions.calendar import utc_midnight
    return utc_midnight(F.add_months(F.trunc(order_date, "month"), 1))


def late_correction_impact(raw: DataFrame) -> DataFrame:
    """Revenue per order month as known when the month closed, against now.

    A version was current at its month's close (midnight UTC of the first day
    of the next month) if it was exported before then and the line's next
    version was not.  The first figure sums the valid versions among those,
    the final one the valid latest versions; the difference is revenue
    restated by late lines and corrections.  A line whose current version
    was invalid at the close counts for nothing, whatever came before it.
    late_lines counts clean lines whose current version arrived after the
    month closed.  One row per (year, month) with clean lines then or now.
    """
    by_age = Window.partitionBy("line_id").orderBy(*VERSION_ORDER)
    versions = raw.select("*", F.lead("ingested_at").over(by_age).alias("replaced_at"))
    closed = _month_close(F.col("order_date"))
    is_final = F.col("replaced_at").isNull()
    at_close = (F.col("ingested_at") < closed) & (is_final | (F.col("replaced_at") >= closed))
    valid = validate(versions).where((F.size("reasons") == 0) & (is_final | at_close))
    by_month = valid.groupBy(F.year("order_date").cast("int").alias("year"),
                             F.month("order_date").cast("int").alias("month")).agg(
        F.sum(F.when(at_close, F.col("price_inr"))).cast(REVENUE).alias("first_revenue"),
        F.sum(F.when(is_final, F.col("price_inr"))).cast(REVENUE).alias("final_revenue"),
        F.count_if(is_final & (F.col("ingested_at") >= closed)).alias("late_lines"))
    return by_month.select(
        "year", "month", "first_revenue", "final_revenue",
        (F.coalesce("final_revenue", F.lit(0)) - F.coalesce("first_revenue", F.lit(0)))
        .alias("restated_revenue"), "late_lines")


LATE_AFTER_DAYS = 7


def restaurant_late_export_share(lines: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per restaurant, the lines that reached the platform more than ``days`` late.

    Lateness is the UTC date of the current version's ``ingested_at`` minus
    the order date, as in ``late_arrival_profile``; late_share_pct is 100
    times late lines over all lines, rounded half up.
    """
    late = F.datediff(utc_date("ingested_at"), F.col("order_date")) > days
    per = lines.groupBy("restaurant_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(late).alias("late_lines"))
    return per.select("restaurant_name", "lines", "late_lines",
                      percent_half_up("late_lines", "lines").alias("late_share_pct"))


def source_system_quality(raw: DataFrame, batches: DataFrame, clean: DataFrame,
                          rejected: DataFrame) -> DataFrame:
    """Rows, current lines, rejected and late lines per exporting system.

    rows counts the raw rows of the system's listed files.  A line belongs
    to the system whose file carried its current version: current_lines
    counts those lines, rejected_lines the rejected ones, late_lines the
    clean ones that arrived more than seven days after the order date.
    rejected_pct is 100 times rejected over current lines, rounded half up.
    """
    systems = batches.select("batch_id", "source_system")
    # counted by file first, so that a join moves one row for each file
    rows = raw.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n")).join(systems, "batch_id").groupBy(
        "source_system").agg(F.sum("n").alias("rows"))
    late = F.datediff(utc_date("ingested_at"), F.col("order_date")) > LATE_AFTER_DAYS
    current = clean.select("batch_id", F.lit(False).alias("is_rejected"), late.alias("is_late")) \
        .unionByName(rejected.select("batch_id", F.lit(True).alias("is_rejected"),
                                     F.lit(False).alias("is_late")))
    by_file = current.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("is_rejected").alias("rejected"),
        F.count_if("is_late").alias("late"))
    per = by_file.join(systems, "batch_id").groupBy("source_system").agg(
        F.sum("lines").alias("current_lines"), F.sum("rejected").alias("rejected_lines"),
        F.sum("late").alias("late_lines"))
    joined = rows.join(per, "source_system", "full")
    current_lines = F.coalesce("current_lines", F.lit(0)).cast("long")
    rejected_lines = F.coalesce("rejected_lines", F.lit(0)).cast("long")
    return joined.select(
        "source_system", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        current_lines.alias("current_lines"), rejected_lines.alias("rejected_lines"),
        percent_half_up(rejected_lines, current_lines).alias("rejected_pct"),
        F.coalesce("late_lines", F.lit(0)).cast("long").alias("late_lines"))


def correction_drift(raw: DataFrame) -> DataFrame:
    """How corrections move price and rating, per restaurant.

    A line is corrected when its first version (least ingested_at, then
    batch_id) and its current version differ in price or rating.  Lines
    count for the current version's restaurant name, trimmed, and lines
    without a name are left out.  avg_price_change is the mean of current
    minus first price; avg_rating_change the same over lines with both
    ratings; both rounded half up.  First and current versions come from
    one aggregation per line after a single shuffle by line_id.
    """
    order = F.struct("ingested_at", "batch_id", "price_inr", "rating", "restaurant_name")
    ends = by_line(raw).groupBy("line_id").agg(
        F.min(order).alias("first"), F.max(order).alias("last"))
    changed = ends.where(
        ~F.col("first.price_inr").eqNullSafe(F.col("last.price_inr"))
        | ~F.col("first.rating").eqNullSafe(F.col("last.rating")))
    both_rated = F.col("first.rating").isNotNull() & F.col("last.rating").isNotNull()
    per = changed.select(
        clean_label("last.restaurant_name").alias("restaurant_name"),
        (F.col("last.price_inr") - F.col("first.price_inr")).alias("price_change"),
        F.when(both_rated, F.col("last.rating") - F.col("first.rating")).alias("rating_change"),
    ).where(F.col("restaurant_name").isNotNull())
    grouped = per.groupBy("restaurant_name").agg(
        F.count(F.lit(1)).alias("corrected_lines"),
        F.sum("price_change").alias("price_sum"), F.count("price_change").alias("priced"),
        F.sum("rating_change").alias("rating_sum"), F.count("rating_change").alias("rated"))
    return grouped.select(
        "restaurant_name", "corrected_lines",
        ratio_half_up("price_sum", "priced", 12, 2).alias("avg_price_change"),
        ratio_half_up("rating_sum", "rated", 10, 2).alias("avg_rating_change"))


# Reference SQL (standard SQL over the raw tables registered as views).

def _trim_sql(c: str) -> str:
    return f"NULLIF(trim({c}, ' ' || chr(9)), '') AS {c}"


_REASON_SQL = ",\n      ".join([
    "CASE WHEN order_date IS NULL THEN 'missing_order_date' END",
    "CASE WHEN order_date > CAST(timezone('UTC', ingested_at) AS DATE) "
    "THEN 'future_order_date' END",
    *[f"CASE WHEN {c} IS NULL THEN 'missing_{c}' END" for c in LABEL_COLUMNS],
    "CASE WHEN price_inr IS NULL THEN 'missing_price' END",
    "CASE WHEN price_inr <= 0 THEN 'bad_price' END",
])

def validated_versions_sql(prefix: str = "", source: str = "dish_orders") -> str:
    """CTEs ``<prefix>versions``, ``<prefix>trimmed``, ``<prefix>checked`` over ``source``."""
    return f"""
{prefix}versions AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY line_id ORDER BY ingested_at DESC, batch_id DESC) AS version_rank
    FROM {source})
  WHERE version_rank = 1),
{prefix}trimmed AS (
  SELECT line_id, batch_id, ingested_at, order_date,
         {", ".join(_trim_sql(c) for c in LABEL_COLUMNS)},
         outlet_id, price_inr, rating, rating_count
  FROM {prefix}versions),
{prefix}checked AS (
  SELECT *, list_sort(list_filter([
      {_REASON_SQL}], lambda r: r IS NOT NULL)) AS reasons
  FROM {prefix}trimmed)"""


def clean_lines_sql(prefix: str = "", source: str = "dish_orders") -> str:
    """CTEs ending in ``<prefix>clean_lines``: the clean lines of ``source``."""
    return f"""{validated_versions_sql(prefix, source)},
{prefix}clean_lines AS (
  SELECT line_id, order_date, state, city, location, restaurant_name, category,
         dish_name, outlet_id, price_inr,
         CASE WHEN rating BETWEEN 1.0 AND 5.0 THEN rating END AS rating,
         CASE WHEN rating_count >= 0 THEN rating_count END AS rating_count,
         batch_id, ingested_at
  FROM {prefix}checked WHERE len(reasons) = 0)
"""


VALIDATED_VERSIONS_SQL = validated_versions_sql()
CLEAN_LINES_CTE = "WITH " + clean_lines_sql()

CLEAN_ORDER_LINES_SQL = CLEAN_LINES_CTE + "SELECT * FROM clean_lines"

QUARANTINE_INVALID_LINES_SQL = f"""WITH {VALIDATED_VERSIONS_SQL}
SELECT line_id, batch_id, ingested_at, reasons FROM checked WHERE len(reasons) > 0"""

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {f.name} IS NULL) AS BIGINT) AS null_count, "
    + (f"CAST(count(*) FILTER (WHERE trim({f.name}, ' ' || chr(9)) = '') AS BIGINT)"
       if isinstance(f.dataType, T.StringType) else "CAST(0 AS BIGINT)")
    + " AS blank_count, CAST(count(*) AS BIGINT) AS total_rows FROM dish_orders"
    for f in DISH_ORDERS.fields)

FIND_DUPLICATE_LINES_SQL = f"""
WITH copies AS (
  SELECT line_id, count(*) AS copies, count(DISTINCT batch_id) AS batches
  FROM dish_orders GROUP BY line_id HAVING count(*) > 1),
versions AS (
  SELECT line_id, count(*) AS versions FROM (
    SELECT DISTINCT line_id, {", ".join(CONTENT_COLUMNS)} FROM dish_orders)
  GROUP BY line_id)
SELECT c.line_id, CAST(c.copies AS BIGINT) AS copies, CAST(c.batches AS BIGINT) AS batches,
       CAST(v.versions AS BIGINT) AS versions, v.versions > 1 AS is_correction
FROM copies c JOIN versions v USING (line_id)"""

LABEL_VARIANTS_SQL = """
WITH pairs AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT '{c}' AS column_name, {c} AS raw_value FROM dish_orders WHERE {c} IS NOT NULL"
    for c in LABEL_VARIANT_COLUMNS) + """),
per_value AS (
  SELECT column_name, raw_value, count(*) AS n,
         lower(NULLIF(trim(raw_value, ' ' || chr(9)), '')) AS canonical
  FROM pairs GROUP BY column_name, raw_value)
SELECT column_name, canonical, CAST(count(*) AS BIGINT) AS variants,
       CAST(sum(n) AS BIGINT) AS rows
FROM per_value WHERE canonical IS NOT NULL
GROUP BY column_name, canonical HAVING count(*) >= 2"""

BATCH_RECONCILIATION_SQL = """
WITH per_file AS (
  SELECT batch_id, count(*) AS received_rows, count(DISTINCT line_id) AS distinct_lines
  FROM dish_orders GROUP BY batch_id)
SELECT b.batch_id, b.source_system, b.received_at, b.declared_rows,
       CAST(coalesce(p.received_rows, 0) AS BIGINT) AS received_rows,
       CAST(coalesce(p.distinct_lines, 0) AS BIGINT) AS distinct_lines,
       CASE WHEN coalesce(p.received_rows, 0) = 0 THEN 'missing'
            WHEN b.declared_rows IS NULL THEN 'unverified'
            WHEN b.declared_rows <> p.received_rows THEN 'mismatch'
            ELSE 'ok' END AS status
FROM load_batches b LEFT JOIN per_file p USING (batch_id)"""


def _late_band_sql() -> str:
    lag = "(CAST(timezone('UTC', ingested_at) AS DATE) - order_date)"
    whens = " ".join(
        f"WHEN {lag} >= {lo} THEN '{label}'" if hi is None
        else f"WHEN {lag} BETWEEN {lo} AND {hi} THEN '{label}'"
        for label, lo, hi in LAG_BANDS)
    return f"CASE {whens} END"


LATE_ARRIVAL_PROFILE_SQL = CLEAN_LINES_CTE + f"""
SELECT lag_band, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(price_inr) AS DECIMAL(22,2)) AS revenue,
       {percent_sql("count(*)", "(SELECT count(*) FROM clean_lines)")} AS line_pct
FROM (SELECT {_late_band_sql()} AS lag_band, price_inr FROM clean_lines)
GROUP BY lag_band"""



def _late_correction_sql() -> str:
    close = ("timezone('UTC', CAST(date_trunc('month', order_date) + INTERVAL 1 MONTH "
             "AS TIMESTAMP))")
    return f"""
WITH aged AS (
  SELECT *, lead(ingested_at) OVER (PARTITION BY line_id ORDER BY ingested_at, batch_id)
    AS replaced_at FROM dish_orders),
trimmed AS (
  SELECT ingested_at, replaced_at, order_date, {", ".join(_trim_sql(c) for c in LABEL_COLUMNS)},
         price_inr, {close} AS closed FROM aged),
valid AS (
  SELECT *, replaced_at IS NULL AS is_final,
         ingested_at < closed AND (replaced_at IS NULL OR replaced_at >= closed) AS at_close
  FROM trimmed WHERE len(list_filter([
      {_REASON_SQL}], lambda r: r IS NOT NULL)) = 0)
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(sum(price_inr) FILTER (WHERE at_close) AS DECIMAL(22,2)) AS first_revenue,
       CAST(sum(price_inr) FILTER (WHERE is_final) AS DECIMAL(22,2)) AS final_revenue,
       coalesce(sum(price_inr) FILTER (WHERE is_final), 0)
         - coalesce(sum(price_inr) FILTER (WHERE at_close), 0) AS restated_revenue,
       CAST(count(*) FILTER (WHERE is_final AND ingested_at >= closed) AS BIGINT) AS late_lines
FROM valid WHERE is_final OR at_close GROUP BY 1, 2"""


LATE_CORRECTION_IMPACT_SQL = _late_correction_sql()

RESTAURANT_LATE_EXPORT_SHARE_SQL = CLEAN_LINES_CTE + f"""
SELECT restaurant_name, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE CAST(timezone('UTC', ingested_at) AS DATE) - order_date
                             > {LATE_AFTER_DAYS}) AS BIGINT) AS late_lines,
       {percent_sql("count(*) FILTER (WHERE CAST(timezone('UTC', ingested_at) AS DATE) - order_date > "
                    + str(LATE_AFTER_DAYS) + ")", "count(*)")} AS late_share_pct
FROM clean_lines GROUP BY restaurant_name"""

SOURCE_SYSTEM_QUALITY_SQL = "WITH " + validated_versions_sql() + f""",
systems AS (SELECT batch_id, source_system FROM load_batches),
row_counts AS (
  SELECT s.source_system, count(*) AS rows
  FROM dish_orders d JOIN systems s USING (batch_id) GROUP BY 1),
current AS (
  SELECT s.source_system, len(c.reasons) > 0 AS is_rejected,
         len(c.reasons) = 0 AND CAST(timezone('UTC', c.ingested_at) AS DATE) - c.order_date
           > {LATE_AFTER_DAYS} AS is_late
  FROM checked c JOIN systems s USING (batch_id)),
per AS (
  SELECT source_system, count(*) AS current_lines,
         count(*) FILTER (WHERE is_rejected) AS rejected_lines,
         count(*) FILTER (WHERE is_late) AS late_lines
  FROM current GROUP BY 1)
SELECT source_system, CAST(coalesce(rows, 0) AS BIGINT) AS rows,
       CAST(coalesce(current_lines, 0) AS BIGINT) AS current_lines,
       CAST(coalesce(rejected_lines, 0) AS BIGINT) AS rejected_lines,
       {percent_sql("coalesce(rejected_lines, 0)", "coalesce(current_lines, 0)")} AS rejected_pct,
       CAST(coalesce(late_lines, 0) AS BIGINT) AS late_lines
FROM row_counts FULL JOIN per USING (source_system)"""

CORRECTION_DRIFT_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY ingested_at, batch_id) AS first_rank,
         row_number() OVER (PARTITION BY line_id ORDER BY ingested_at DESC, batch_id DESC)
           AS last_rank
  FROM dish_orders),
ends AS (
  SELECT f.line_id, f.price_inr AS first_price, l.price_inr AS last_price,
         f.rating AS first_rating, l.rating AS last_rating,
         NULLIF(trim(l.restaurant_name, ' ' || chr(9)), '') AS restaurant_name
  FROM ranked f JOIN ranked l ON f.line_id = l.line_id AND f.first_rank = 1 AND l.last_rank = 1),
changed AS (
  SELECT restaurant_name, last_price - first_price AS price_change,
         CASE WHEN first_rating IS NOT NULL AND last_rating IS NOT NULL
              THEN last_rating - first_rating END AS rating_change
  FROM ends
  WHERE (first_price IS DISTINCT FROM last_price OR first_rating IS DISTINCT FROM last_rating)
    AND restaurant_name IS NOT NULL)
SELECT restaurant_name, CAST(count(*) AS BIGINT) AS corrected_lines,
       {ratio_sql("sum(price_change)", "count(price_change)", 12)} AS avg_price_change,
       {ratio_sql("sum(rating_change)", "count(rating_change)", 10)} AS avg_rating_change
FROM changed GROUP BY restaurant_name"""
