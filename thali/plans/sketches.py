"""Approximate summaries and price tiers over the clean lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thali.operators import approx, price_bands
from thali.plans.context import clean_lines


def approx_distinct_dishes_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct dishes per city."""
    return approx.approx_distinct_dishes_by_city(clean_lines(spark, source_dir))


def approx_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate price percentiles."""
    return approx.approx_price_quantiles(clean_lines(spark, source_dir))


def equi_depth_price_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five price bands of about equal depth."""
    return approx.equi_depth_price_bands(clean_lines(spark, source_dir))


def approx_heavy_dishes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dishes with at least one percent of lines."""
    return approx.approx_heavy_dishes(clean_lines(spark, source_dir))


def optimal_price_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five optimal price tiers."""
    return price_bands.optimal_price_bands(clean_lines(spark, source_dir))
