"""Customers: how valuable they are, and how they move between cuisines."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thali.functions.calendar import utc_date
from thali.functions.cumulative import rows_below
from thali.functions.exact import percent_half_up, percent_sql
from thali.operators.cleaning import CLEAN_LINES_CTE
from thali.sources.schemas import REVENUE

SCORES = 5
PATH_PERCENT = 5


def _scored(customers: DataFrame, measure: str) -> Column:
    """Score of each customer by the share of customers with a smaller ``measure``.

    Scores rise with the measure, so customers are compared with the least
    measure of each score: at most five values, fetched from the counts.
    """
    below = rows_below(customers, measure)
    score = (F.floor(F.col("below") * SCORES / F.col("rows")) + 1).cast("int")
    steps = below.groupBy(score.alias("score")).agg(F.min(measure).alias("least")).collect()
    return F.greatest(F.lit(None), F.lit(None).cast("int"), *[
        F.when(F.col(measure) >= F.lit(s.least), s.score) for s in steps])


def customer_value_scores(lines: DataFrame, basket_lines: DataFrame, baskets: DataFrame) -> DataFrame:
    """Recency, frequency and spend of each customer, each scored from 1 to 5 (best).

    A score depends on how many customers do strictly worse, so equal
    customers get equal scores.  Days count up to the latest basket of all,
    guests' included.
    """
    spend = lines.select("line_id", "price_inr").join(basket_lines, "line_id").groupBy("basket_id").agg(
        F.sum("price_inr").alias("spend"))
    today = baskets.select(F.max(utc_date("placed_at"))).scalar()
    customers = (baskets.where(F.col("customer_id").isNotNull()).join(spend, "basket_id", "left")
                 .groupBy("customer_id").agg(
                     F.max(utc_date("placed_at")).alias("last_date"), F.count(F.lit(1)).alias("total_baskets"),
                     F.coalesce(F.sum("spend"), F.lit(0)).cast(REVENUE).alias("total_spend"))
                 .checkpoint())
    return customers.select(
        "customer_id", F.date_diff(today, "last_date").alias("days_since_last"), "total_baskets", "total_spend",
        _scored(customers, "last_date").alias("recency_score"),
        _scored(customers, "total_baskets").alias("frequency_score"),
        _scored(customers, "total_spend").alias("spend_score"))


def cuisine_order_paths(lines: DataFrame, basket_lines: DataFrame, baskets: DataFrame,
                        percent: int = PATH_PERCENT) -> DataFrame:
    """Orders of two or more cuisines that at least ``percent`` of the customers follow over their visits.

    Visits are the distinct times at which a customer placed baskets; a path
    takes one cuisine from each of several visits, with any visits between.
    """
    cuisines = lines.select("line_id", "category").join(basket_lines, "line_id").join(
        baskets.where(F.col("customer_id").isNotNull()), "basket_id")
    visits = cuisines.groupBy("customer_id", "placed_at").agg(F.sort_array(F.collect_set("category")).alias("cuisines"))
    in_order = F.sort_array(F.collect_list(F.struct("placed_at", "cuisines")))
    paths = visits.groupBy("customer_id").agg(F.transform(in_order, lambda v: v["cuisines"]).alias("sequence")).checkpoint()
    customers = paths.count()
    # the support lies just under the threshold, as its product with the count is inexact; the filter below is exact
    found = PrefixSpan(minSupport=max(percent / 100 - 1e-9, 0.0), maxPatternLength=2**31 - 1).findFrequentSequentialPatterns(paths)
    one_each = F.forall("sequence", lambda visit: F.size(visit) == 1)
    kept = found.where((F.size("sequence") > 1) & one_each & (F.col("freq") * 100 >= customers * percent))
    return kept.select(F.flatten("sequence").alias("cuisines"), F.col("freq").alias("customers"),
                       percent_half_up("freq", F.lit(customers)).alias("customer_pct"))


# Reference SQL over the raw tables.

CUSTOMER_VALUE_SCORES_SQL = CLEAN_LINES_CTE + f"""
, spend AS (
  SELECT basket_id, sum(price_inr) AS spend FROM clean_lines JOIN basket_lines USING (line_id) GROUP BY 1),
customers AS (
  SELECT customer_id, CAST(date_diff('day', CAST(max(placed_at) AS DATE),
           (SELECT CAST(max(placed_at) AS DATE) FROM baskets)) AS INTEGER) AS days_since_last,
         count(*) AS total_baskets, CAST(coalesce(sum(spend), 0) AS DECIMAL(22,2)) AS total_spend
  FROM baskets LEFT JOIN spend USING (basket_id) WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT *, CAST(1 + {SCORES} * (rank() OVER (ORDER BY days_since_last DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + {SCORES} * (rank() OVER (ORDER BY total_baskets) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + {SCORES} * (rank() OVER (ORDER BY total_spend) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM customers"""

CUISINE_ORDER_PATHS_SQL = CLEAN_LINES_CTE.replace("WITH", "WITH RECURSIVE", 1) + f"""
, visits AS (
  SELECT DISTINCT customer_id, placed_at, category
  FROM clean_lines JOIN basket_lines USING (line_id) JOIN baskets USING (basket_id) WHERE customer_id IS NOT NULL),
total AS (SELECT count(DISTINCT customer_id) AS n FROM visits),
followed AS (
  SELECT [category] AS cuisines, customer_id, min(placed_at) AS reached FROM visits GROUP BY 1, 2
  QUALIFY 100 * count(*) OVER (PARTITION BY [category]) >= {PATH_PERCENT} * (SELECT n FROM total)
  UNION ALL
  SELECT * FROM (
    SELECT list_append(f.cuisines, v.category) AS cuisines, customer_id, min(v.placed_at) AS reached
    FROM followed f JOIN visits v USING (customer_id) WHERE v.placed_at > f.reached GROUP BY 1, 2)
  QUALIFY 100 * count(*) OVER (PARTITION BY cuisines) >= {PATH_PERCENT} * (SELECT n FROM total))
SELECT cuisines, count(*) AS customers, {percent_sql("count(*)", "(SELECT n FROM total)")} AS customer_pct
FROM followed WHERE len(cuisines) > 1 GROUP BY 1"""
