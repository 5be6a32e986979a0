"""Days on which a city's orders leave their usual level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BASELINE_DAYS = 28
MIN_SCORE = 3.0


def city_demand_anomalies(lines: DataFrame, days: int = BASELINE_DAYS, min_score: float = MIN_SCORE) -> DataFrame:
    """Days whose orders jumped or collapsed against the ``days`` days before.

    Days without any order count as zero, so outages show.  ``score`` is the
    distance from the mean of the days before, in standard deviations.  Counts
    vary by chance with a variance of about their mean, so a quiet baseline
    never takes less than that.  The first ``days`` days of a city have no
    full baseline and are not judged.  Every city is judged up to the last
    date of all lines, so one that stops ordering shows too.
    """
    city = ["state", "city"]
    daily = lines.groupBy(*city, "order_date").agg(F.count(F.lit(1)).alias("orders"))
    last = daily.agg(F.max("order_date").alias("last")).select("last").scalar()
    calendar = daily.groupBy(*city).agg(F.min("order_date").alias("first")).select(
        *city, F.explode(F.sequence("first", last)).alias("order_date"))
    filled = calendar.join(daily, [*city, "order_date"], "left").fillna(0, ["orders"])
    before = Window.partitionBy(*city).orderBy("order_date").rowsBetween(-days, -1)
    usual = F.avg("orders").over(before)
    spread = F.sqrt(F.greatest(F.var_pop("orders").over(before), usual, F.lit(1.0)))
    judged = filled.select(
        *city, "order_date", "orders", usual.alias("usual_orders"),
        ((F.col("orders") - usual) / spread).alias("score"),
        F.count("orders").over(before).alias("known_days"))
    return judged.where((F.col("known_days") == days) & (F.abs("score") >= min_score)).select(
        *city, "order_date", "orders", "usual_orders", "score",
        F.when(F.col("score") > 0, "jump").otherwise("collapse").alias("direction"))
