"""Core KPIs over clean dish lines: volume, sales, price and satisfaction.

Every function takes clean lines (the output of ``clean_order_lines``) and
returns a small DataFrame.  One-row KPIs scan only the columns they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.functions.exact import mean_half_up, percent_half_up, percent_sql, ratio_sql
from thali.functions.measures import HIGH_RATING, avg_rating, kpi_parts, kpi_values
from thali.operators.cleaning import CLEAN_LINES_CTE
from thali.sources.schemas import REVENUE


def total_orders(lines: DataFrame) -> DataFrame:
    """Number of dish lines."""
    return lines.agg(F.count(F.lit(1)).alias("total_orders"))


def total_revenue(lines: DataFrame) -> DataFrame:
    """Exact sum of line prices; null over no lines."""
    return lines.agg(F.sum("price_inr").cast(REVENUE).alias("total_revenue"))


def avg_dish_price(lines: DataFrame) -> DataFrame:
    """Mean price of a dish line, rounded half up to two places."""
    parts = lines.agg(F.sum("price_inr").alias("s"), F.count(F.lit(1)).alias("n"))
    return parts.select(mean_half_up("s", "n").alias("avg_dish_price"))


def avg_rating_kpi(lines: DataFrame) -> DataFrame:
    """Unweighted mean of non-null ratings, rounded half up to two places."""
    parts = lines.agg(F.sum("rating").alias("rating_sum"),
                      F.count("rating").alias("rated_lines"))
    return parts.select(avg_rating())


def high_rating_percentage(lines: DataFrame) -> DataFrame:
    """Share of all lines rated 4.0 or more; unrated lines count as not high."""
    parts = lines.agg(F.count_if(F.col("rating") >= HIGH_RATING).alias("high"),
                      F.count(F.lit(1)).alias("n"))
    return parts.select(percent_half_up("high", "n").alias("high_rating_percentage"))


def kpi_summary(lines: DataFrame) -> DataFrame:
    """All five core KPIs in one row."""
    return lines.agg(*kpi_parts()).select(*kpi_values())


def sliced_kpis(lines: DataFrame, by: list, where=None) -> DataFrame:
    """The five core KPIs per group of ``by`` (column names or expressions)."""
    if where is not None:
        lines = lines.where(where)
    grouped = lines.groupBy(*by).agg(*kpi_parts())
    keys = [c for c in grouped.columns if c not in
            ("total_orders", "total_revenue", "rating_sum", "rated_lines", "high_lines")]
    return grouped.select(*keys, *kpi_values())


def state_kpis(lines: DataFrame) -> DataFrame:
    """The five core KPIs per state."""
    return sliced_kpis(lines, ["state"])


def slice_metrics(lines: DataFrame) -> DataFrame:
    """The five core KPIs per year, quarter, state and cuisine."""
    return sliced_kpis(lines, [
        F.year("order_date").cast("int").alias("year"),
        F.quarter("order_date").cast("int").alias("quarter"),
        "state", "category"])


def filter_groups(lines: DataFrame, by: list, having) -> DataFrame:
    """Groups of ``by`` whose KPIs pass the ``having`` condition."""
    return sliced_kpis(lines, by).where(having)


# Reference SQL over the raw tables, built on the clean-lines definition.

def _kpi_sql(group: str = "", source: str = "clean_lines") -> str:
    keys = f"{group}, " if group else ""
    tail = f" GROUP BY {group}" if group else ""
    return (CLEAN_LINES_CTE + f"""
SELECT {keys}CAST(count(*) AS BIGINT) AS total_orders,
       CAST(sum(price_inr) AS DECIMAL(22,2)) AS total_revenue,
       {ratio_sql("sum(price_inr)", "count(*)")} AS avg_dish_price,
       {ratio_sql("sum(rating)", "count(rating)")} AS avg_rating,
       {percent_sql("count(CASE WHEN rating >= 4 THEN 1 END)", "count(*)")}
         AS high_rating_percentage
FROM {source}{tail}""")


TOTAL_ORDERS_SQL = CLEAN_LINES_CTE + "SELECT CAST(count(*) AS BIGINT) AS total_orders FROM clean_lines"
TOTAL_REVENUE_SQL = CLEAN_LINES_CTE + (
    "SELECT CAST(sum(price_inr) AS DECIMAL(22,2)) AS total_revenue FROM clean_lines")
AVG_DISH_PRICE_SQL = CLEAN_LINES_CTE + (
    f"SELECT {ratio_sql('sum(price_inr)', 'count(*)')} AS avg_dish_price FROM clean_lines")
AVG_RATING_SQL = CLEAN_LINES_CTE + (
    f"SELECT {ratio_sql('sum(rating)', 'count(rating)')} AS avg_rating FROM clean_lines")
HIGH_RATING_PERCENTAGE_SQL = CLEAN_LINES_CTE + (
    f"SELECT {percent_sql('count(CASE WHEN rating >= 4 THEN 1 END)', 'count(*)')} "
    "AS high_rating_percentage FROM clean_lines")
KPI_SUMMARY_SQL = _kpi_sql()
STATE_KPIS_SQL = _kpi_sql("state")
SLICE_METRICS_SQL = _kpi_sql(
    "year, quarter, state, category",
    "(SELECT *, CAST(year(order_date) AS INTEGER) AS year, "
    "CAST(quarter(order_date) AS INTEGER) AS quarter FROM clean_lines) AS sliced")
