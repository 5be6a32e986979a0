"""Model jobs: rating prediction, high-rating odds, demand forecast, city clusters, recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thali.operators import modeling, recommendations
from thali.plans.context import clean_lines
from thali.session import new_work_path
from thali.sources.tables import read_table


def rating_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted rating per clean line; the model is stored in the shared folder."""
    return modeling.rating_prediction(clean_lines(spark, source_dir),
                                      new_work_path(spark, "rating-model"))


def high_rating_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability of a high rating per clean line; the model is stored."""
    return modeling.high_rating_classifier(clean_lines(spark, source_dir),
                                           new_work_path(spark, "high-rating-model"))


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per city for the next three months."""
    return modeling.demand_forecast(clean_lines(spark, source_dir))


def city_cuisine_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cities grouped by cuisine mix."""
    return modeling.city_cuisine_clusters(clean_lines(spark, source_dir))


def dish_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten dishes for each customer; the city shares they come from are stored."""
    ordered = recommendations.customer_lines(
        clean_lines(spark, source_dir), read_table(spark, source_dir, "basket_lines"), read_table(spark, source_dir, "baskets"))
    training = ordered.where(~F.col("held_out")).checkpoint()
    path = new_work_path(spark, "dish-shares")
    recommendations.city_dish_shares(training).write.parquet(path)
    return recommendations.recommended_dishes(training, spark.read.parquet(path))
