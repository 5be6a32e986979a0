"""Monthly scorecards for restaurant partners."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thali.functions.exact import ratio_sql
from thali.functions.measures import avg_rating, order_totals, rating_parts
from thali.operators.cleaning import CLEAN_LINES_CTE

MICROS_PER_MINUTE = 60_000_000


def monthly_outlet_scorecards(lines: DataFrame, outlets: DataFrame, basket_lines: DataFrame, baskets: DataFrame) -> DataFrame:
    """Sales, rating, rank in the city and median delivery time per listed outlet and month.

    Lines are summed per outlet and month before they meet the listing.  A
    basket counts once for each outlet and month with a line in it.
    """
    key = ["outlet_id", "month"]
    dated = lines.where(F.col("outlet_id").isNotNull()).withColumn("month", F.trunc("order_date", "month"))
    sales = dated.groupBy(*key).agg(*order_totals(), *rating_parts()).join(
        outlets.select("outlet_id", "state", "city"), "outlet_id")
    in_city = Window.partitionBy("state", "city", "month").orderBy(F.desc("total_revenue"))
    ranked = sales.withColumn("city_rank", F.rank().over(in_city).cast("long"))
    took = F.unix_micros("delivered_at") - F.unix_micros("placed_at")
    delivered = baskets.where(F.col("delivered_at") >= F.col("placed_at")).select("basket_id", took.alias("took"))
    times = (dated.select(*key, "line_id").join(basket_lines, "line_id").select(*key, "basket_id").distinct()
             .join(delivered, "basket_id").groupBy(*key)
             .agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY took)").alias("took")))
    return ranked.join(times, key, "left").select(
        *key, "total_orders", "total_revenue", avg_rating(), "city_rank",
        (F.col("took") / MICROS_PER_MINUTE).alias("median_delivery_minutes"))


# Reference SQL over the raw tables.
MONTHLY_OUTLET_SCORECARDS_SQL = CLEAN_LINES_CTE + f"""
, dated AS (
  SELECT c.*, o.state AS listed_state, o.city AS listed_city, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM clean_lines c JOIN outlets o USING (outlet_id)),
sales AS (
  SELECT outlet_id, month, listed_state, listed_city, count(*) AS total_orders,
         CAST(sum(price_inr) AS DECIMAL(22,2)) AS total_revenue, {ratio_sql("sum(rating)", "count(rating)")} AS avg_rating
  FROM dated GROUP BY ALL),
times AS (
  SELECT outlet_id, month, quantile_disc(took, 0.5) / {MICROS_PER_MINUTE} AS median_delivery_minutes FROM (
    SELECT DISTINCT outlet_id, month, basket_id, epoch_us(delivered_at) - epoch_us(placed_at) AS took
    FROM dated JOIN basket_lines USING (line_id) JOIN baskets USING (basket_id) WHERE delivered_at >= placed_at)
  GROUP BY ALL)
SELECT outlet_id, month, total_orders, total_revenue, avg_rating,
       rank() OVER (PARTITION BY listed_state, listed_city, month ORDER BY total_revenue DESC) AS city_rank,
       median_delivery_minutes
FROM sales LEFT JOIN times USING (outlet_id, month)"""
