"""Demand over time: calendar trends, growth and smoothing.

Lines are first reduced to one row per period, so the windows that compare
periods see at most one row per calendar month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thali.functions.calendar import iso_weekday, month_index, month_name, weekday_name
from thali.functions.exact import percent_half_up, percent_sql, ratio_half_up, ratio_sql
from thali.functions.measures import order_totals
from thali.operators.cleaning import CLEAN_LINES_CTE
from thali.sources.schemas import REVENUE



def _year():
    return F.year("order_date").cast("int").alias("year")


def _month():
    return F.month("order_date").cast("int").alias("month")


def monthly_totals(lines: DataFrame) -> DataFrame:
    """Orders and revenue per (year, month) with lines."""
    return lines.groupBy(_year(), _month()).agg(*order_totals())


def monthly_trend(lines: DataFrame) -> DataFrame:
    """Orders and revenue per calendar month, in calendar order."""
    m = monthly_totals(lines)
    name = month_name(F.make_date("year", "month", F.lit(1)))
    return m.select("year", "month", name.alias("month_name"),
                    "total_orders", "total_revenue").orderBy("year", "month")


def quarterly_trend(lines: DataFrame) -> DataFrame:
    """Orders and revenue per calendar quarter, in calendar order."""
    return (lines.groupBy(_year(), F.quarter("order_date").cast("int").alias("quarter"))
            .agg(*order_totals()).orderBy("year", "quarter"))


def yearly_trend(lines: DataFrame) -> DataFrame:
    """Orders and revenue per calendar year, in calendar order."""
    return lines.groupBy(_year()).agg(*order_totals()).orderBy("year")


def weekday_trend(lines: DataFrame) -> DataFrame:
    """Orders and revenue per ISO weekday, Monday first."""
    return (lines.groupBy(iso_weekday("order_date").alias("weekday"),
                          weekday_name("order_date").alias("weekday_name"))
            .agg(*order_totals()).orderBy("weekday"))


def _calendar():
    return Window.orderBy("year", "month")


def mom_order_growth(lines: DataFrame) -> DataFrame:
    """Orders per month minus those of the previous month with lines."""
    m = monthly_totals(lines)
    prev = F.lag("total_orders").over(_calendar())
    return m.select("year", "month", "total_orders",
                    (F.col("total_orders") - prev).alias("order_growth"))


def mom_revenue_growth(lines: DataFrame) -> DataFrame:
    """Revenue per month next to the previous month's, and the change."""
    m = monthly_trend(lines)
    with_prev = m.withColumn("prev_month_revenue", F.lag("total_revenue").over(_calendar()))
    return with_prev.select(
        "year", "month", "month_name", "total_revenue", "prev_month_revenue",
        (F.col("total_revenue") - F.col("prev_month_revenue")).alias("revenue_growth"),
    ).orderBy("year", "month")


def yoy_monthly_growth(lines: DataFrame) -> DataFrame:
    """Revenue of each month against the same month a year earlier."""
    m = monthly_totals(lines).withColumn("__m", month_index("year", "month"))
    year_ago = Window.orderBy("__m").rangeBetween(-12, -12)
    with_prev = m.withColumn("prev_year_revenue",
                             F.max("total_revenue").over(year_ago).cast(REVENUE))
    growth = ratio_half_up(
        (F.col("total_revenue") - F.col("prev_year_revenue")) * F.lit(100),
        F.col("prev_year_revenue"), 10, 2)
    return with_prev.select("year", "month", "total_revenue", "prev_year_revenue",
                            growth.alias("yoy_growth_pct"))


def rolling_three_month_revenue(lines: DataFrame) -> DataFrame:
    """Each month's revenue with the total of it and the two calendar months before."""
    m = monthly_totals(lines).withColumn("__m", month_index("year", "month"))
    last_three = Window.orderBy("__m").rangeBetween(-2, 0)
    return m.select("year", "month", "total_revenue",
                    F.sum("total_revenue").over(last_three).cast(REVENUE)
                    .alias("rolling_3m_revenue"))


def cuisine_monthly_trend(lines: DataFrame) -> DataFrame:
    """Orders and revenue per cuisine and month with the cuisine's share of the month."""
    per = lines.groupBy("category", _year(), _month()).agg(*order_totals())
    month_total = F.sum("total_orders").over(Window.partitionBy("year", "month"))
    return per.select("category", "year", "month", "total_orders", "total_revenue",
                      percent_half_up("total_orders", month_total).alias("order_share_pct"))


def city_mom_revenue_growth(lines: DataFrame) -> DataFrame:
    """Month-on-month revenue change within each (state, city)."""
    per = lines.groupBy("state", "city", _year(), _month()).agg(
        F.sum("price_inr").cast(REVENUE).alias("total_revenue"))
    w = Window.partitionBy("state", "city").orderBy("year", "month")
    with_prev = per.withColumn("prev_month_revenue", F.lag("total_revenue").over(w))
    return with_prev.select(
        "state", "city", "year", "month", "total_revenue", "prev_month_revenue",
        (F.col("total_revenue") - F.col("prev_month_revenue")).alias("revenue_growth"))


def new_restaurants_per_month(lines: DataFrame) -> DataFrame:
    """Restaurants selling for the first time per month, and the running count."""
    first = lines.groupBy("restaurant_name").agg(F.min("order_date").alias("first_date"))
    per = first.groupBy(F.year("first_date").cast("int").alias("year"),
                        F.month("first_date").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("new_restaurants"))
    running = Window.orderBy("year", "month").rowsBetween(Window.unboundedPreceding, 0)
    return per.select("year", "month", "new_restaurants",
                      F.sum("new_restaurants").over(running).cast("long")
                      .alias("cumulative_restaurants"))


# Reference SQL over the raw tables, built on the clean-lines definition.

_MONTHLY_SQL = CLEAN_LINES_CTE + """,
monthly AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
         monthname(min(order_date)) AS month_name,
         CAST(count(*) AS BIGINT) AS total_orders,
         CAST(sum(price_inr) AS DECIMAL(22,2)) AS total_revenue
  FROM clean_lines GROUP BY 1, 2)
"""

MONTHLY_TREND_SQL = _MONTHLY_SQL + "SELECT * FROM monthly ORDER BY year, month"

QUARTERLY_TREND_SQL = CLEAN_LINES_CTE + """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(quarter(order_date) AS INTEGER) AS quarter,
       CAST(count(*) AS BIGINT) AS total_orders, CAST(sum(price_inr) AS DECIMAL(22,2)) AS total_revenue
FROM clean_lines GROUP BY 1, 2 ORDER BY 1, 2"""

YEARLY_TREND_SQL = CLEAN_LINES_CTE + """
SELECT CAST(year(order_date) AS INTEGER) AS year,
       CAST(count(*) AS BIGINT) AS total_orders, CAST(sum(price_inr) AS DECIMAL(22,2)) AS total_revenue
FROM clean_lines GROUP BY 1 ORDER BY 1"""

WEEKDAY_TREND_SQL = CLEAN_LINES_CTE + """
SELECT CAST(isodow(order_date) AS INTEGER) AS weekday, dayname(min(order_date)) AS weekday_name,
       CAST(count(*) AS BIGINT) AS total_orders, CAST(sum(price_inr) AS DECIMAL(22,2)) AS total_revenue
FROM clean_lines GROUP BY 1 ORDER BY 1"""

MOM_ORDER_GROWTH_SQL = _MONTHLY_SQL + """
SELECT year, month, total_orders,
       total_orders - lag(total_orders) OVER (ORDER BY year, month) AS order_growth
FROM monthly"""

MOM_REVENUE_GROWTH_SQL = _MONTHLY_SQL + """
SELECT year, month, month_name, total_revenue, prev_month_revenue,
       CAST(total_revenue - prev_month_revenue AS DECIMAL(23,2)) AS revenue_growth
FROM (SELECT *, lag(total_revenue) OVER (ORDER BY year, month) AS prev_month_revenue FROM monthly)
ORDER BY year, month"""

YOY_MONTHLY_GROWTH_SQL = _MONTHLY_SQL + f"""
SELECT m.year, m.month, m.total_revenue, p.total_revenue AS prev_year_revenue,
       {ratio_sql("100 * (m.total_revenue - p.total_revenue)", "p.total_revenue")}
         AS yoy_growth_pct
FROM monthly m LEFT JOIN monthly p ON p.year = m.year - 1 AND p.month = m.month"""

ROLLING_THREE_MONTH_REVENUE_SQL = _MONTHLY_SQL + """
SELECT year, month, total_revenue,
       CAST(sum(total_revenue) OVER (ORDER BY year * 12 + month
            RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS rolling_3m_revenue
FROM monthly"""

CUISINE_MONTHLY_TREND_SQL = CLEAN_LINES_CTE + f"""
SELECT category, year, month, total_orders, total_revenue,
       {percent_sql("total_orders", "sum(total_orders) OVER (PARTITION BY year, month)")}
         AS order_share_pct
FROM (SELECT category, CAST(year(order_date) AS INTEGER) AS year,
             CAST(month(order_date) AS INTEGER) AS month,
             CAST(count(*) AS BIGINT) AS total_orders,
             CAST(sum(price_inr) AS DECIMAL(22,2)) AS total_revenue
      FROM clean_lines GROUP BY 1, 2, 3)"""

CITY_MOM_REVENUE_GROWTH_SQL = CLEAN_LINES_CTE + """
SELECT state, city, year, month, total_revenue, prev_month_revenue,
       CAST(total_revenue - prev_month_revenue AS DECIMAL(23,2)) AS revenue_growth
FROM (SELECT *, lag(total_revenue) OVER (PARTITION BY state, city ORDER BY year, month)
                AS prev_month_revenue
      FROM (SELECT state, city, CAST(year(order_date) AS INTEGER) AS year,
                   CAST(month(order_date) AS INTEGER) AS month,
                   CAST(sum(price_inr) AS DECIMAL(22,2)) AS total_revenue
            FROM clean_lines GROUP BY 1, 2, 3, 4))"""

NEW_RESTAURANTS_PER_MONTH_SQL = CLEAN_LINES_CTE + """
SELECT year, month, new_restaurants,
       CAST(sum(new_restaurants) OVER (ORDER BY year, month) AS BIGINT) AS cumulative_restaurants
FROM (SELECT CAST(year(first_date) AS INTEGER) AS year, CAST(month(first_date) AS INTEGER) AS month,
             CAST(count(*) AS BIGINT) AS new_restaurants
      FROM (SELECT restaurant_name, min(order_date) AS first_date
            FROM clean_lines GROUP BY 1)
      GROUP BY 1, 2)"""


def revenue_growth_drivers(lines: DataFrame) -> DataFrame:
    """Each month's revenue change, split by what restaurants did since the previous month with lines.

    Restaurants that are new or gone bring their whole revenue.  For the others
    more or fewer lines count at the old mean price, and the rest is dearer or
    cheaper dishes.  Both effects are exact sums, rounded once.
    """
    per = lines.groupBy("restaurant_name", F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).cast("decimal(10,0)").alias("n"), F.sum("price_inr").cast("decimal(18,2)").alias("revenue"))
    order = Window.orderBy("month")  # one row a month
    months = per.select("month").distinct().select(
        "month", F.lag("month").over(order).alias("previous"), F.lead("month").over(order).alias("next"))
    now = per.join(months.where("previous IS NOT NULL"), "month").select(
        "restaurant_name", "month", F.col("n").alias("n1"), F.col("revenue").alias("r1"))
    then = per.join(months.where("next IS NOT NULL"), "month").select(
        "restaurant_name", F.col("next").alias("month"), F.col("n").alias("n0"), F.col("revenue").alias("r0"))
    at_old_price = F.col("r0") * F.col("n1") / F.col("n0")

    def total(value: Column, digits: int = 22) -> Column:
        return F.round(F.coalesce(F.sum(value), F.lit(0)), 2).cast(f"decimal({digits},2)")

    return now.join(then, ["restaurant_name", "month"], "full").groupBy("month").agg(
        total(F.coalesce("r1", F.lit(0)) - F.coalesce("r0", F.lit(0)), 23).alias("revenue_growth"),
        total(F.when(F.col("n0").isNull(), F.col("r1"))).alias("gained_restaurants"),
        total(F.when(F.col("n1").isNull(), -F.col("r0"))).alias("lost_restaurants"),
        total(at_old_price - F.when(F.col("n1").isNotNull(), F.col("r0"))).alias("order_effect"),
        total(F.col("r1") - at_old_price).alias("price_effect"))


def _drivers_sql() -> str:
    return CLEAN_LINES_CTE + """,
per AS (SELECT restaurant_name, date_trunc('month', order_date) AS month, count(*) AS n, sum(price_inr) AS r
        FROM clean_lines GROUP BY ALL),
months AS (SELECT month, lag(month) OVER (ORDER BY month) AS previous FROM (SELECT DISTINCT month FROM per)),
pairs AS (
  SELECT coalesce(a.month, b.month) AS month, a.n AS n1, a.r AS r1, b.n AS n0, b.r AS r0
  FROM (SELECT * FROM per JOIN months USING (month) WHERE previous IS NOT NULL) a
  FULL JOIN (SELECT restaurant_name, m.month, n, r FROM per JOIN months m ON per.month = m.previous) b
    ON a.restaurant_name = b.restaurant_name AND a.month = b.month)
SELECT CAST(month AS DATE) AS month,
       CAST(sum(coalesce(r1, 0)) - sum(coalesce(r0, 0)) AS DECIMAL(23,2)) AS revenue_growth,
       CAST(coalesce(sum(r1) FILTER (WHERE n0 IS NULL), 0) AS DECIMAL(22,2)) AS gained_restaurants,
       CAST(-coalesce(sum(r0) FILTER (WHERE n1 IS NULL), 0) AS DECIMAL(22,2)) AS lost_restaurants,
       CAST(round(coalesce(sum((n1 - n0) * CAST(r0 AS DOUBLE) / n0), 0), 2) AS DECIMAL(22,2)) AS order_effect,
       CAST(round(coalesce(sum(r1 - n1 * CAST(r0 AS DOUBLE) / n0), 0), 2) AS DECIMAL(22,2)) AS price_effect
FROM pairs GROUP BY month"""


REVENUE_GROWTH_DRIVERS_SQL = _drivers_sql()
