"""Revenue concentration: Pareto curves and the leading 80 percent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.functions.cumulative import (GRAND, RUNNING, TIES, descending_running_total,
                                        share_percent)
from thali.operators.cleaning import CLEAN_LINES_CTE
from thali.sources.schemas import REVENUE

PARETO_COLUMN = "cumulative_revenue_pct"


def _pareto_totals(lines: DataFrame, keys: list[str]) -> DataFrame:
    per = lines.groupBy(*keys).agg(
        F.sum("price_inr").cast(REVENUE).alias("total_revenue"))
    totals = descending_running_total(per, "total_revenue")
    return totals.withColumn(PARETO_COLUMN, share_percent(RUNNING, GRAND))


def pareto(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Revenue per group of ``keys`` and the cumulative share up to it."""
    return _pareto_totals(lines, keys).select(*keys, "total_revenue", PARETO_COLUMN) \
        .orderBy(F.desc("total_revenue"), *keys)


def restaurant_pareto(lines: DataFrame) -> DataFrame:
    """Each restaurant's revenue and the cumulative share up to it."""
    return pareto(lines, ["restaurant_name"])


def dish_pareto(lines: DataFrame) -> DataFrame:
    """Each dish's revenue and the cumulative share up to it."""
    return pareto(lines, ["dish_name"])


def city_pareto(lines: DataFrame) -> DataFrame:
    """Each city's revenue and the cumulative share up to it."""
    return pareto(lines, ["state", "city"])


def pareto_leaders(lines: DataFrame, share: float = 80.0,
                   keys: tuple[str, ...] = ("restaurant_name",)) -> DataFrame:
    """The smallest leading set of groups that brings ``share`` percent of revenue.

    A group is kept when the revenue of groups with strictly more revenue is
    below the target.  That keeps the group crossing the line and every
    group tied with it.  The test uses exact decimal sums, not the double
    share.
    """
    totals = _pareto_totals(lines, list(keys))
    ahead = F.col(RUNNING) - F.col(TIES)
    target = F.col(GRAND) * F.lit(share)
    return totals.where(ahead * F.lit(100) < target).select(
        *keys, "total_revenue", PARETO_COLUMN).orderBy(F.desc("total_revenue"), *keys)


# Reference SQL over the raw tables, built on the clean-lines definition.

def _pareto_sql(keys: str, leaders_only: bool = False) -> str:
    where = ("WHERE (running - tie_total) * 100 < grand_total * 80" if leaders_only else "")
    return CLEAN_LINES_CTE + f"""
, per_group AS (
  SELECT {keys}, CAST(sum(price_inr) AS DECIMAL(22,2)) AS total_revenue
  FROM clean_lines GROUP BY {keys})
SELECT {keys}, total_revenue,
       CAST(running AS DOUBLE) * 100 / CAST(grand_total AS DOUBLE) AS cumulative_revenue_pct
FROM (SELECT *, sum(total_revenue) OVER (ORDER BY total_revenue DESC) AS running,
             sum(total_revenue) OVER (PARTITION BY total_revenue) AS tie_total,
             sum(total_revenue) OVER () AS grand_total
      FROM per_group)
{where}
ORDER BY total_revenue DESC, {keys}"""


RESTAURANT_PARETO_SQL = _pareto_sql("restaurant_name")
DISH_PARETO_SQL = _pareto_sql("dish_name")
CITY_PARETO_SQL = _pareto_sql("state, city")
PARETO_LEADERS_SQL = _pareto_sql("restaurant_name", leaders_only=True)
