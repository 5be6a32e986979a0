"""Dishes that customers are likely to order next.

Most customers order in one city, and cities differ in what they like, so the
model is each city's share of orders per dish.  Shares of small cities lean
on those of all cities.  A customer's own dishes get a bonus that grows with
their part in what the customer ordered.  The last basket of each customer
with an earlier one is held out, so the recommendations can be judged by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thali.functions.ranking import top_k_per_group

DISHES = 10
PRIOR_LINES = 50  # lines of all cities that are mixed into each city's own
OWN_BONUS = 0.02  # added to a dish's share for a customer who ordered nothing else

CITY = ["state", "city"]


def customer_lines(lines: DataFrame, basket_lines: DataFrame, baskets: DataFrame) -> DataFrame:
    """Lines of known customers; ``held_out`` marks the last basket of those with an earlier one."""
    ordered = (lines.select("line_id", *CITY, "dish_name").join(basket_lines, "line_id")
               .join(baskets.where(F.col("customer_id").isNotNull()).select("basket_id", "customer_id", "placed_at"), "basket_id"))
    of_customer = Window.partitionBy("customer_id")
    at = F.struct("placed_at", "basket_id")
    last = F.max(at).over(of_customer)
    return ordered.withColumn("held_out", (at == last) & (F.min(at).over(of_customer) < last)).select(
        "customer_id", "basket_id", *CITY, "dish_name", "held_out")


def city_dish_shares(training: DataFrame) -> DataFrame:
    """The model: share of each dish in a city's orders.

    Every city lists the dishes ordered there and the ten most ordered of all
    cities.  No other dish could be among its first ten.
    """
    lines = training.select(F.count(F.lit(1))).scalar()
    overall = training.groupBy("dish_name").agg((F.count(F.lit(1)) / lines).alias("usual"))
    favourites = overall.orderBy(F.desc("usual"), "dish_name").limit(DISHES)
    sold = training.groupBy(*CITY, "dish_name").agg(F.count(F.lit(1)).alias("n"))
    listed = favourites.select(F.collect_list("dish_name")).scalar()
    everywhere = sold.select(*CITY).distinct().withColumn("names", listed).select(
        *CITY, F.explode("names").alias("dish_name"), F.lit(0).cast("long").alias("n"))
    counted = sold.unionByName(everywhere).groupBy(*CITY, "dish_name").agg(F.sum("n").alias("n"))
    in_city = F.sum("n").over(Window.partitionBy(*CITY))
    share = (F.col("n") + F.col("usual") * PRIOR_LINES) / (in_city + PRIOR_LINES)
    return counted.join(overall, "dish_name").select(*CITY, "dish_name", share.alias("share"))


def recommended_dishes(training: DataFrame, shares: DataFrame) -> DataFrame:
    """The ten likeliest dishes of each customer by the ``shares`` of their usual city.

    Only the city's first ten and the customer's own dishes are scored, as a
    dish without bonus can't get past the city's first ten.
    """
    visited = training.groupBy("customer_id", *CITY).agg(F.count(F.lit(1)).alias("n"))
    home = visited.groupBy("customer_id").agg(
        F.max(F.struct("n", *CITY)).alias("most"), F.sum("n").alias("lines")).select("customer_id", "lines", "most.state", "most.city")
    first = top_k_per_group(shares, CITY, DISHES, [F.desc("share"), F.col("dish_name")]).groupBy(*CITY).agg(
        F.collect_list(F.struct("dish_name", "share")).alias("first"))
    of_city = home.join(first, CITY).select("customer_id", F.inline("first")).withColumn("bonus", F.lit(0.0))
    own = (training.groupBy("customer_id", "dish_name").agg(F.count(F.lit(1)).alias("n")).join(home, "customer_id")
           .join(shares, [*CITY, "dish_name"], "left")
           .select("customer_id", "dish_name", F.coalesce("share", F.lit(0.0)).alias("share"),
                   (F.col("n") / F.col("lines") * OWN_BONUS).alias("bonus")))
    scored = of_city.unionByName(own).groupBy("customer_id", "dish_name").agg((F.max("share") + F.max("bonus")).alias("score"))
    return top_k_per_group(scored, ["customer_id"], DISHES, [F.desc("score"), F.col("dish_name")]).select(
        "customer_id", "rank", "dish_name")
