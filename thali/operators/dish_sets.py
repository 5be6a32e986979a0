"""Sets of dishes that customers repeatedly put into one basket.

The sets are the closed ones: no further dish is in every basket that holds
the set.  They are grown level by level.  Each level adds one dish to every
set found so far, and takes along all dishes that the baskets left have in
common.  A grown set is kept only if it took along no dish that sorts before
the added one, so each closed set is reached exactly once, and none of the
far more numerous sets that aren't closed is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thali.operators.cleaning import CLEAN_LINES_CTE

LEAST_DISHES = 3
LEAST_BASKETS = 2


def closed_dish_sets(baskets: DataFrame, least_dishes: int = LEAST_DISHES, least_baskets: int = LEAST_BASKETS) -> DataFrame:
    """Closed sets of at least ``least_dishes`` that ``least_baskets`` of the ``dishes`` arrays hold.

    Baskets with the same dishes are counted once with their number.  A level
    is a few shuffles over the baskets that still hold a set; there are at
    most as many levels as dishes in the largest basket.
    """
    spark = baskets.sparkSession
    no_dishes = F.array().cast("array<string>")
    held = (baskets.where(F.size("dishes") >= least_dishes).groupBy("dishes").agg(F.count(F.lit(1)).alias("n"))
            .select(no_dishes.alias("found"), F.lit(None).cast("string").alias("added"), "dishes", "n"))
    key = ["found", "added"]
    levels = []
    while True:
        later = F.filter(F.array_except("dishes", "found"), lambda d: F.col("added").isNull() | (d > F.col("added")))
        grown = held.select("found", F.explode(later).alias("added"), "dishes", "n")
        counts = (grown.select(*key, F.explode("dishes").alias("dish"), "n")
                  .groupBy(*key, "dish").agg(F.sum("n").alias("n"))
                  .withColumn("together", F.max("n").over(Window.partitionBy(*key))))
        common = (counts.where((F.col("n") == F.col("together")) & (F.col("together") >= least_baskets))
                  .groupBy(*key, "together").agg(F.sort_array(F.collect_set("dish")).alias("common")))
        earlier = F.exists(F.array_except("common", "found"), lambda d: d < F.col("added"))
        level = common.where(~earlier).checkpoint()
        if level.isEmpty():
            break
        levels.append(level.where(F.size("common") >= least_dishes).select(
            F.col("common").alias("dishes"), F.col("together").alias("baskets_together")))
        held = grown.join(level, key).select(F.col("common").alias("found"), "added", "dishes", "n").checkpoint()
    result = spark.createDataFrame([], "dishes array<string>, baskets_together bigint")
    for level in levels:
        result = result.unionByName(level)
    return result


def dish_sets_for_combos(lines: DataFrame, basket_lines: DataFrame) -> DataFrame:
    """Closed sets of three or more dishes that at least two baskets hold."""
    baskets = (lines.select("line_id", "dish_name").join(basket_lines.where(F.col("basket_id").isNotNull()), "line_id")
               .groupBy("basket_id").agg(F.sort_array(F.collect_set("dish_name")).alias("dishes")))
    return closed_dish_sets(baskets)


# Reference SQL: all that two or more baskets have in common, by repeated intersection.
DISH_SETS_FOR_COMBOS_SQL = CLEAN_LINES_CTE.replace("WITH", "WITH RECURSIVE", 1) + f"""
, filled AS (
  SELECT basket_id, list_sort(list(DISTINCT dish_name)) AS dishes
  FROM clean_lines JOIN basket_lines USING (line_id) WHERE basket_id IS NOT NULL
  GROUP BY 1 HAVING count(DISTINCT dish_name) >= {LEAST_DISHES}),
shared AS (
  SELECT dishes FROM filled
  UNION SELECT list_sort(list_intersect(s.dishes, f.dishes)) FROM shared s JOIN filled f
    ON len(list_intersect(s.dishes, f.dishes)) >= {LEAST_DISHES})
SELECT s.dishes, count(*) AS baskets_together FROM shared s JOIN filled f ON list_has_all(f.dishes, s.dishes)
GROUP BY 1 HAVING count(*) >= {LEAST_BASKETS}"""
