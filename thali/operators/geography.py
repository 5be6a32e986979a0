"""Where demand comes from: cities, neighbourhoods and local favourites.

A city is the pair (state, city), so equal city names in different states
stay apart.  Labels compare exactly (case-sensitive, binary order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.functions.exact import percent_half_up, percent_sql, ratio_sql
from thali.functions.measures import avg_rating, order_totals, rating_parts
from thali.functions.ranking import top_k, top_k_per_group
from thali.operators.cleaning import CLEAN_LINES_CTE
from thali.sources.schemas import REVENUE

CITY = ["state", "city"]


def city_totals(lines: DataFrame) -> DataFrame:
    """Orders and revenue per city."""
    return lines.groupBy(*CITY).agg(*order_totals())


def top_cities_by_orders(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` cities with most lines; ties by state, then city."""
    best = top_k(city_totals(lines), n,
                 [F.desc("total_orders"), F.asc("state"), F.asc("city")])
    return best.select("rank", "state", "city", "total_orders").orderBy("rank")


def top_cities_by_revenue(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` cities with most revenue; ties by state, then city."""
    best = top_k(city_totals(lines), n,
                 [F.desc("total_revenue"), F.asc("state"), F.asc("city")])
    return best.select("rank", "state", "city", "total_revenue").orderBy("rank")


def city_revenue_share(lines: DataFrame) -> DataFrame:
    """Each city's percentage of all revenue, rounded half up."""
    per = lines.groupBy(*CITY).agg(F.sum("price_inr").cast(REVENUE).alias("total_revenue"))
    total = lines.select(F.sum("price_inr")).scalar()
    return per.select(*CITY, "total_revenue",
                      percent_half_up("total_revenue", total).alias("revenue_pct"))


def state_city_rollup(lines: DataFrame) -> DataFrame:
    """Orders and revenue per city, per state and in total."""
    rolled = lines.rollup(*CITY).agg(*order_totals(), F.grouping_id().alias("__g"))
    level = (F.when(F.col("__g") == 0, "city")
             .when(F.col("__g") == 1, "state").otherwise("total"))
    return rolled.select(level.alias("rollup_level"), *CITY, "total_orders", "total_revenue")


def city_cuisine_matrix(lines: DataFrame) -> DataFrame:
    """Orders, revenue and mean rating for every city and cuisine pair."""
    per = lines.groupBy(*CITY, "category").agg(*order_totals(), *rating_parts())
    return per.select(*CITY, "category", "total_orders", "total_revenue", avg_rating())


def top_dishes_per_city(lines: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most ordered dishes in every city; ties by dish name."""
    per = lines.groupBy(*CITY, "dish_name").agg(F.count(F.lit(1)).alias("total_orders"))
    best = top_k_per_group(per, CITY, n, [F.desc("total_orders"), F.asc("dish_name")])
    return best.select(*CITY, "rank", "dish_name", "total_orders")


def top_restaurants_per_city(lines: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` highest-earning restaurants in every city; ties by name."""
    per = lines.groupBy(*CITY, "restaurant_name").agg(*order_totals())
    best = top_k_per_group(per, CITY, n, [F.desc("total_revenue"), F.asc("restaurant_name")])
    return best.select(*CITY, "rank", "restaurant_name", "total_revenue", "total_orders")


def top_locations_per_city(lines: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` busiest locations in every city; ties by location."""
    per = lines.groupBy(*CITY, "location").agg(*order_totals())
    best = top_k_per_group(per, CITY, n, [F.desc("total_orders"), F.asc("location")])
    return best.select(*CITY, "rank", "location", "total_orders", "total_revenue")


# Reference SQL over the raw tables, built on the clean-lines definition.

_CITY_TOTALS = """
city_totals AS (
  SELECT state, city, CAST(count(*) AS BIGINT) AS total_orders,
         CAST(sum(price_inr) AS DECIMAL(22,2)) AS total_revenue
  FROM clean_lines GROUP BY state, city)
"""

TOP_CITIES_BY_ORDERS_SQL = CLEAN_LINES_CTE + "," + _CITY_TOTALS + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_orders DESC, state, city) AS INTEGER) AS rank,
         state, city, total_orders FROM city_totals)
WHERE rank <= 10"""

TOP_CITIES_BY_REVENUE_SQL = CLEAN_LINES_CTE + "," + _CITY_TOTALS + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, state, city) AS INTEGER) AS rank,
         state, city, total_revenue FROM city_totals)
WHERE rank <= 10"""

CITY_REVENUE_SHARE_SQL = CLEAN_LINES_CTE + "," + _CITY_TOTALS + f"""
SELECT state, city, total_revenue,
       {percent_sql("total_revenue", "(SELECT sum(price_inr) FROM clean_lines)")} AS revenue_pct
FROM city_totals"""

STATE_CITY_ROLLUP_SQL = CLEAN_LINES_CTE + """
SELECT CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'total' END
         AS rollup_level,
       state, city, CAST(count(*) AS BIGINT) AS total_orders,
       CAST(sum(price_inr) AS DECIMAL(22,2)) AS total_revenue
FROM clean_lines GROUP BY ROLLUP (state, city)"""

CITY_CUISINE_MATRIX_SQL = CLEAN_LINES_CTE + f"""
SELECT state, city, category, CAST(count(*) AS BIGINT) AS total_orders,
       CAST(sum(price_inr) AS DECIMAL(22,2)) AS total_revenue,
       {ratio_sql("sum(rating)", "count(rating)")} AS avg_rating
FROM clean_lines GROUP BY state, city, category"""


def _top_per_city_sql(item: str, n: int, order: str, measures: str) -> str:
    return CLEAN_LINES_CTE + f"""
SELECT state, city, rank, {item}, {measures} FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY state, city ORDER BY {order}, {item})
                 AS INTEGER) AS rank
  FROM (SELECT state, city, {item}, CAST(count(*) AS BIGINT) AS total_orders,
               CAST(sum(price_inr) AS DECIMAL(22,2)) AS total_revenue
        FROM clean_lines GROUP BY state, city, {item}))
WHERE rank <= {n}"""


TOP_DISHES_PER_CITY_SQL = _top_per_city_sql(
    "dish_name", 3, "total_orders DESC", "total_orders")
TOP_RESTAURANTS_PER_CITY_SQL = _top_per_city_sql(
    "restaurant_name", 5, "total_revenue DESC", "total_revenue, total_orders")
TOP_LOCATIONS_PER_CITY_SQL = _top_per_city_sql(
    "location", 3, "total_orders DESC", "total_orders, total_revenue")
