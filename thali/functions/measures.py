"""Order, revenue and rating measures shared by every report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from thali.functions.exact import mean_half_up, percent_half_up
from thali.sources.schemas import REVENUE

HIGH_RATING = 4


def order_totals() -> list[Column]:
    """Dish lines and their summed price."""
    return [F.count(F.lit(1)).alias("total_orders"),
            F.sum("price_inr").cast(REVENUE).alias("total_revenue")]


def rating_parts() -> list[Column]:
    """Sum and count of non-null ratings: the parts of an unweighted mean."""
    return [F.sum("rating").alias("rating_sum"),
            F.count("rating").alias("rated_lines")]


def kpi_parts() -> list[Column]:
    """Additive parts of the five core KPIs."""
    return [*order_totals(), *rating_parts(),
            F.count_if(F.col("rating") >= HIGH_RATING).alias("high_lines")]


def avg_rating(sum_col: str = "rating_sum", count_col: str = "rated_lines") -> Column:
    """Mean rating rounded half up to two places; null when nothing is rated."""
    return mean_half_up(sum_col, count_col).alias("avg_rating")


def kpi_values() -> list[Column]:
    """The five core KPIs from the columns of ``kpi_parts``."""
    return [
        F.col("total_orders"),
        F.col("total_revenue"),
        mean_half_up("total_revenue", "total_orders").alias("avg_dish_price"),
        avg_rating(),
        percent_half_up("high_lines", "total_orders").alias("high_rating_percentage"),
    ]
