"""Opportunity segments: volume against satisfaction.

A group has high volume when its line count is at least the mean lines per
group, and a high rating when its mean rating is at least the mean of all
ratings.  Both tests cross-multiply exact sums, so no rounded mean decides
a segment.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.functions.exact import ratio_sql
from thali.functions.measures import avg_rating
from thali.operators.cleaning import CLEAN_LINES_CTE


def opportunities(lines: DataFrame, key: str, label: str | None = None,
                  min_orders: int | None = None, min_rating: float | None = None) -> DataFrame:
    """Segment every group of ``key``.

    Segments: quality_improvement (high volume, low rating),
    growth_opportunity (low volume, high rating), strong, weak, and unrated
    for groups with no rated line.  A group has high volume from ``min_orders``
    lines on and a high rating from a mean of ``min_rating`` on; without them,
    the cut-offs are the mean lines per group and the mean rating of all lines.
    """
    label = label or key
    # Checkpointed: the groups feed both the rows and the cut-offs.
    per = lines.groupBy(F.col(key).alias(label)).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rated_lines")).checkpoint()
    totals = per.select(F.struct(
        F.sum("total_orders").alias("lines"),
        F.count(F.lit(1)).alias("groups"),
        F.sum("rating_sum").alias("rating_sum"),
        F.sum("rated_lines").alias("rated"))).scalar()
    high_volume = F.col("total_orders") * totals["groups"] >= totals["lines"]
    high_rating = (F.col("rating_sum") * totals["rated"]
                   >= totals["rating_sum"] * F.col("rated_lines"))
    if min_orders is not None:
        high_volume = F.col("total_orders") >= min_orders
    if min_rating is not None:
        high_rating = F.col("rating_sum") >= F.lit(Decimal(str(min_rating))) * F.col("rated_lines")
    segment = (F.when(F.col("rated_lines") == 0, "unrated")
               .when(high_volume & high_rating, "strong")
               .when(high_volume, "quality_improvement")
               .when(high_rating, "growth_opportunity")
               .otherwise("weak"))
    return per.select(label, "total_orders", avg_rating(), segment.alias("segment"))


def cuisine_opportunities(lines: DataFrame, **cut_offs) -> DataFrame:
    """Cuisine segments by volume and rating."""
    return opportunities(lines, "category", "cuisine", **cut_offs)


def restaurant_opportunities(lines: DataFrame, **cut_offs) -> DataFrame:
    """Restaurant segments by volume and rating."""
    return opportunities(lines, "restaurant_name", **cut_offs)


def dish_opportunities(lines: DataFrame, **cut_offs) -> DataFrame:
    """Dish segments by volume and rating."""
    return opportunities(lines, "dish_name", **cut_offs)


# Reference SQL over the raw tables, built on the clean-lines definition.

def _opportunities_sql(key: str, label: str) -> str:
    return CLEAN_LINES_CTE + f"""
, per_group AS (
  SELECT {key} AS {label}, count(*) AS total_orders, sum(rating) AS rating_sum,
         count(rating) AS rated_lines
  FROM clean_lines GROUP BY {key}),
totals AS (
  SELECT sum(total_orders) AS lines, count(*) AS groups, sum(rating_sum) AS rating_sum,
         sum(rated_lines) AS rated
  FROM per_group)
SELECT {label}, CAST(total_orders AS BIGINT) AS total_orders,
       {ratio_sql("g.rating_sum", "g.rated_lines")} AS avg_rating,
       CASE WHEN g.rated_lines = 0 THEN 'unrated'
            WHEN g.total_orders * t.groups >= t.lines
                 AND g.rating_sum * t.rated >= t.rating_sum * g.rated_lines THEN 'strong'
            WHEN g.total_orders * t.groups >= t.lines THEN 'quality_improvement'
            WHEN g.rating_sum * t.rated >= t.rating_sum * g.rated_lines THEN 'growth_opportunity'
            ELSE 'weak' END AS segment
FROM per_group g CROSS JOIN totals t"""


CUISINE_OPPORTUNITIES_SQL = _opportunities_sql("category", "cuisine")
RESTAURANT_OPPORTUNITIES_SQL = _opportunities_sql("restaurant_name", "restaurant_name")
DISH_OPPORTUNITIES_SQL = _opportunities_sql("dish_name", "dish_name")
