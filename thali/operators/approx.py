"""Approximate and sketch-based summaries that stay cheap at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thali.sources.schemas import PRICE

# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Percentiles reported for pricing.
PRICE_PERCENTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)
# Quantiles cutting lines into five equally deep price bands.
EQUI_DEPTH_CUTS = (0.2, 0.4, 0.6, 0.8)


def approx_distinct_dishes_by_city(lines: DataFrame) -> DataFrame:
    """HyperLogLog++ estimate of distinct dishes per (state, city)."""
    return lines.groupBy("state", "city").agg(
        F.approx_count_distinct("dish_name", DISTINCT_RSD).cast("double")
        .alias("distinct_dishes_estimate"))


def approx_price_quantiles(lines: DataFrame, percentiles=PRICE_PERCENTILES) -> DataFrame:
    """Line prices at the given percentiles, each an actual line price."""
    values = lines.agg(F.percentile_approx("price_inr", list(percentiles),
                                           QUANTILE_ACCURACY).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in percentiles]).alias("percentile"),
                         F.col("v").alias("price_inr"))
    return values.select(F.inline(pairs)).select(
        F.col("percentile").cast("double"), F.col("price_inr").cast(PRICE))


def equi_depth_price_bands(lines: DataFrame, cuts=EQUI_DEPTH_CUTS) -> DataFrame:
    """Bands between approximate price quantiles, with exact line counts.

    The cut prices come from one scalar subquery; each line is then placed
    by comparing its price with the cuts.  Every band appears, empty ones
    with zero lines.
    """
    spark = lines.sparkSession
    edges = lines.select(F.percentile_approx("price_inr", list(cuts), QUANTILE_ACCURACY)
                         .cast(T.ArrayType(PRICE))).scalar()
    band = F.lit(0)
    for i in range(1, len(cuts) + 1):
        band = band + F.when(F.col("price_inr") >= F.element_at(edges, i), 1).otherwise(0)
    counts = lines.groupBy(band.cast("int").alias("band")).agg(
        F.count(F.lit(1)).alias("total_orders"))
    bands = spark.range(len(cuts) + 1).select(F.col("id").cast("int").alias("band"))
    lower = F.when(F.col("band") > 0, F.element_at(edges, F.col("band")))
    upper = F.when(F.col("band") < len(cuts), F.element_at(edges, F.col("band") + 1))
    return bands.join(counts, "band", "left").select(
        "band", lower.cast(PRICE).alias("lower_bound"), upper.cast(PRICE).alias("upper_bound"),
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("long").alias("total_orders"))


# Dishes the heavy-hitter sketch tracks; its counts are off by at most 3.5 / HEAVY_COUNTERS of all lines.
HEAVY_COUNTERS = 8192
HEAVY_SHARE_PCT = 1.0


def approx_heavy_dishes(lines: DataFrame, share_pct: float = HEAVY_SHARE_PCT,
                        counters: int = HEAVY_COUNTERS) -> DataFrame:
    """Dishes making up at least ``share_pct`` percent of lines, in one pass.

    Each task sends one sketch of fixed size, whatever the number of distinct
    dishes.  The sketch never counts a dish too low, and at most
    100 / ``share_pct`` dishes can reach the share, so none is missed.
    """
    most = min(counters, int(200 / share_pct) + 1)
    found = lines.agg(F.count("dish_name").alias("total"), F.call_function(
        "approx_top_k", F.col("dish_name"), F.lit(most), F.lit(counters)).alias("top"))
    share = F.col("count") * F.lit(100.0) / F.col("total")
    return (found.select("total", F.inline("top")).select(F.col("item").alias("dish_name"),
                                                          share.alias("estimated_share_pct"))
            .where(F.col("estimated_share_pct") >= share_pct))
