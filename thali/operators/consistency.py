"""Join consistency of order lines, outlets, localities, changes and files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECKS = ("line_outlet_missing", "line_outlet_unknown", "row_batch_unknown",
          "outlet_locality_unknown", "locality_duplicate_key", "change_outlet_unknown",
          "change_same_instant")


def _count(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failing_rows")).select(
        F.lit(name).alias("check_name"), "failing_rows")


def _sum(name: str, df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.coalesce(F.sum(col), F.lit(0)).cast("long").alias("failing_rows")).select(
        F.lit(name).alias("check_name"), "failing_rows")


def join_consistency_check(lines: DataFrame, raw: DataFrame, outlets: DataFrame,
                           localities: DataFrame, changes: DataFrame,
                           batches: DataFrame) -> DataFrame:
    """Seven checks, each with its failing row count; all always present.

    Lines and rows are counted by outlet and by file before they meet another
    table, so a join never moves more than one row for each id.
    """
    outlet_ids = outlets.select("outlet_id")
    by_outlet = lines.groupBy("outlet_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("outlet_id").isNotNull())
    by_file = raw.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
    locality_keys = localities.groupBy("state", "city", "location").agg(
        F.count(F.lit(1)).alias("n"))
    change_ids = changes.select("change_id", "outlet_id", "changed_at").dropDuplicates(
        ["change_id"])
    instants = change_ids.groupBy("outlet_id", "changed_at").agg(
        F.count(F.lit(1)).alias("n"))
    parts = [
        _count("line_outlet_missing", lines.where(F.col("outlet_id").isNull())),
        _sum("line_outlet_unknown", by_outlet.join(outlet_ids, "outlet_id", "left_anti"), "n"),
        _sum("row_batch_unknown", by_file.join(batches.select("batch_id"), "batch_id", "left_anti"), "n"),
        _count("outlet_locality_unknown",
               outlets.select("locality_id").join(
                   localities.select("locality_id"), "locality_id", "left_anti")),
        _sum("locality_duplicate_key", locality_keys.where(F.col("n") > 1), "n"),
        _count("change_outlet_unknown",
               change_ids.join(outlet_ids, "outlet_id", "left_anti")),
        _sum("change_same_instant", instants.where(F.col("n") > 1), "n"),
    ]
    checks = reduce(DataFrame.unionByName, parts)
    return checks.select("check_name", "failing_rows",
                         (F.col("failing_rows") == 0).alias("passed"))


# Reference SQL over the raw tables.

def _consistency_sql() -> str:
    from thali.operators.cleaning import CLEAN_LINES_CTE
    return CLEAN_LINES_CTE + """,
changes AS (SELECT DISTINCT ON (change_id) change_id, outlet_id, changed_at FROM outlet_changes),
counts AS (
  SELECT 1 AS position, 'line_outlet_missing' AS check_name,
         (SELECT count(*) FROM clean_lines WHERE outlet_id IS NULL) AS failing_rows
  UNION ALL SELECT 2, 'line_outlet_unknown',
         (SELECT count(*) FROM clean_lines WHERE outlet_id IS NOT NULL
            AND outlet_id NOT IN (SELECT outlet_id FROM outlets))
  UNION ALL SELECT 3, 'row_batch_unknown',
         (SELECT count(*) FROM dish_orders WHERE batch_id NOT IN (SELECT batch_id FROM load_batches))
  UNION ALL SELECT 4, 'outlet_locality_unknown',
         (SELECT count(*) FROM outlets WHERE locality_id NOT IN (SELECT locality_id FROM localities))
  UNION ALL SELECT 5, 'locality_duplicate_key',
         (SELECT coalesce(sum(n), 0) FROM (
            SELECT count(*) AS n FROM localities GROUP BY state, city, location HAVING count(*) > 1))
  UNION ALL SELECT 6, 'change_outlet_unknown',
         (SELECT count(*) FROM changes WHERE outlet_id NOT IN (SELECT outlet_id FROM outlets))
  UNION ALL SELECT 7, 'change_same_instant',
         (SELECT coalesce(sum(n), 0) FROM (
            SELECT count(*) AS n FROM changes GROUP BY outlet_id, changed_at HAVING count(*) > 1)))
SELECT check_name, CAST(failing_rows AS BIGINT) AS failing_rows, failing_rows = 0 AS passed
FROM counts"""


JOIN_CONSISTENCY_CHECK_SQL = _consistency_sql()
