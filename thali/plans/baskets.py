"""Jobs over the checkouts of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thali.operators import baskets, customers, dish_sets
from thali.plans.context import clean_lines
from thali.sources.tables import read_table


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each month's new customers who order again later."""
    return baskets.customer_retention(read_table(spark, source_dir, "baskets"))


def delivery_times_by_city_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery minutes per city and hour of the day."""
    return baskets.delivery_times_by_city_hour(read_table(spark, source_dir, "baskets"),
                                               read_table(spark, source_dir, "localities"))


def hourly_city_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Baskets to expect per city, weekday and hour."""
    return baskets.hourly_city_demand(read_table(spark, source_dir, "baskets"),
                                      read_table(spark, source_dir, "localities"))


def monthly_basket_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Basket size and spend per month."""
    return baskets.monthly_basket_kpis(clean_lines(spark, source_dir),
                                       read_table(spark, source_dir, "basket_lines"),
                                       read_table(spark, source_dir, "baskets"))


def dishes_ordered_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dishes that share baskets more often than chance suggests."""
    return baskets.dishes_ordered_together(clean_lines(spark, source_dir),
                                           read_table(spark, source_dir, "basket_lines"))


def peak_deliveries_under_way(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most deliveries in progress at once in each city, and when."""
    return baskets.peak_deliveries_under_way(read_table(spark, source_dir, "baskets"),
                                             read_table(spark, source_dir, "localities"))


def customer_value_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers scored by recency, frequency and spend."""
    return customers.customer_value_scores(clean_lines(spark, source_dir),
                                           read_table(spark, source_dir, "basket_lines"),
                                           read_table(spark, source_dir, "baskets"))


def cuisine_order_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """The usual order in which customers move from cuisine to cuisine."""
    return customers.cuisine_order_paths(clean_lines(spark, source_dir),
                                         read_table(spark, source_dir, "basket_lines"),
                                         read_table(spark, source_dir, "baskets"))


def dish_sets_for_combos(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sets of three or more dishes that share baskets repeatedly."""
    return dish_sets.dish_sets_for_combos(clean_lines(spark, source_dir),
                                          read_table(spark, source_dir, "basket_lines"))
