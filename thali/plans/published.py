"""KPI reports computed from a stored star and kept for analysts."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thali.operators import concentration, kpis, menu, trends
from thali.operators.star import DIMENSIONS, star_lines
from thali.plans.star import load_star
from thali.session import new_work_path
from thali.sources.star_store import Star, read_star
from thali.sources.tables import read_table

# Report: (operator, columns it reads, columns that name a row)
PUBLISHED = {
    "total_orders": (kpis.total_orders, ["price_inr"], []),
    "total_revenue": (kpis.total_revenue, ["price_inr"], []),
    "avg_dish_price": (kpis.avg_dish_price, ["price_inr"], []),
    "avg_rating": (kpis.avg_rating_kpi, ["rating"], []),
    "high_rating_percentage": (kpis.high_rating_percentage, ["rating"], []),
    "mom_order_growth": (trends.mom_order_growth, ["order_date", "price_inr"], ["year", "month"]),
    "mom_revenue_growth": (trends.mom_revenue_growth, ["order_date", "price_inr"], ["year", "month"]),
    "cuisine_performance": (menu.cuisine_performance, ["category", "price_inr", "rating"], ["cuisine"]),
    "restaurant_pareto": (concentration.restaurant_pareto, ["restaurant_name", "price_inr"],
                          ["restaurant_name"]),
}


def star_report(loaded: Star, name: str) -> DataFrame:
    """One published report, reading only the star tables it needs."""
    build, columns, _ = PUBLISHED[name]
    return build(star_lines(loaded["fact_orders"], loaded.tables, columns))


def lines_for(loaded: Star, *expressions: str) -> DataFrame:
    """Lines of a star with its measures and the labels that SQL ``expressions`` mention."""
    text = " ".join(expressions)
    labels = [c for dim in DIMENSIONS for c in dim.natural_key if re.search(rf"\b{c}\b", text, re.IGNORECASE)]
    return star_lines(loaded["fact_orders"], loaded.tables, ["price_inr", "rating", "rating_count", *labels])


def _numbers(report: DataFrame, name: str) -> DataFrame:
    """A report's numbers in long form: one row per item and measure."""
    keys = PUBLISHED[name][2]
    if keys == ["year", "month"]:
        item = F.format_string("%04d-%02d", *keys)
    else:
        item = F.col(keys[0]) if keys else F.lit("all")
    measures = [c for c in report.columns if c not in (*keys, "month_name")]
    values = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                       for c in measures])
    return report.select(F.lit(name).alias("report"), item.alias("item"), F.inline(values))


def publish_reports(spark: SparkSession, star_dir: str, target: str) -> DataFrame:
    """Compute all reports from the star at ``star_dir``, store each below ``target`` under its name.

    Returns their numbers in long form.
    """
    loaded = read_star(spark, star_dir)
    numbers = []
    for name in PUBLISHED:
        star_report(loaded, name).write.parquet(f"{target}/{name}")
        numbers.append(_numbers(spark.read.parquet(f"{target}/{name}"), name))
    return reduce(DataFrame.unionByName, numbers)


def publish_kpi_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the star once and publish the KPI reports from it."""
    root = new_work_path(spark, "published")
    load_star(spark, read_table(spark, source_dir, "dish_orders"), f"{root}/star")
    return publish_reports(spark, f"{root}/star", f"{root}/reports")
