"""Restaurants, dishes, cuisines and prices.

Restaurants group by name, so outlets of a chain form one group; dishes
group by menu name.  Labels compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thali.functions.bands import PRICE_BAND_EDGES, band_bounds, band_index
from thali.functions.calendar import month_index, month_start
from thali.functions.exact import (mean_half_up, percent_half_up, percent_sql, ratio_half_up,
                                  ratio_sql)
from thali.functions.measures import avg_rating, order_totals, rating_parts
from thali.functions.ranking import top_k
from thali.operators.cleaning import CLEAN_LINES_CTE
from thali.sources.schemas import PRICE


def _top(lines: DataFrame, name: str, metric: str, n: int) -> DataFrame:
    per = lines.groupBy(name).agg(*order_totals())
    best = top_k(per, n, [F.desc(metric), F.asc(name)])
    return best.select("rank", name, "total_orders", "total_revenue").orderBy("rank")


def top_restaurants_by_orders(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` restaurants with most lines."""
    return _top(lines, "restaurant_name", "total_orders", n)


def top_restaurants_by_revenue(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` restaurants with most revenue."""
    return _top(lines, "restaurant_name", "total_revenue", n)


def top_dishes_by_orders(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most ordered dishes."""
    return _top(lines, "dish_name", "total_orders", n)


def top_dishes_by_revenue(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` dishes with most revenue."""
    return _top(lines, "dish_name", "total_revenue", n)


def cuisine_performance(lines: DataFrame) -> DataFrame:
    """Lines and mean rating per cuisine, most ordered first."""
    per = lines.groupBy(F.col("category").alias("cuisine")).agg(
        F.count(F.lit(1)).alias("total_orders"), *rating_parts())
    return per.select("cuisine", "total_orders", avg_rating()).orderBy(
        F.desc("total_orders"), "cuisine")


def busy_restaurants(lines: DataFrame, min_orders: int = 100) -> DataFrame:
    """Restaurants with at least ``min_orders`` lines."""
    per = lines.groupBy("restaurant_name").agg(*order_totals(), *rating_parts())
    return per.where(F.col("total_orders") >= min_orders).select(
        "restaurant_name", "total_orders", "total_revenue", avg_rating())


def weighted_cuisine_rating(lines: DataFrame) -> DataFrame:
    """Cuisine ratings weighted by the number of ratings behind each line."""
    weighted = (F.col("rating").isNotNull()) & (F.col("rating_count") > 0)
    per = lines.groupBy("category").agg(
        F.count_if(weighted).alias("rated_lines"),
        F.sum(F.when(weighted, F.col("rating") * F.col("rating_count"))).alias("w_sum"),
        F.sum(F.when(weighted, F.col("rating_count").cast("long"))).alias("w"))
    return per.select("category", "rated_lines",
                      mean_half_up("w_sum", "w").alias("weighted_rating"))


def orders_by_price_range(lines: DataFrame, edges=PRICE_BAND_EDGES) -> DataFrame:
    """Lines and revenue per half-open price band; empty bands are left out."""
    per = lines.groupBy(band_index("price_inr", edges).alias("band")).agg(*order_totals())
    lower, upper = band_bounds("band", edges)
    return per.select("band", lower.alias("lower_bound"), upper.alias("upper_bound"),
                      "total_orders", "total_revenue").orderBy("band")


def price_band_by_cuisine(lines: DataFrame, edges=PRICE_BAND_EDGES) -> DataFrame:
    """Lines per price band within each cuisine, with the band's share."""
    per = lines.groupBy("category", band_index("price_inr", edges).alias("band")).agg(
        F.count(F.lit(1)).alias("total_orders"))
    cuisine_total = F.sum("total_orders").over(Window.partitionBy("category"))
    return per.select("category", "band", "total_orders",
                      percent_half_up("total_orders", cuisine_total).alias("band_share_pct"))


def rating_distribution(lines: DataFrame) -> DataFrame:
    """Lines per rating value, unrated lines as a null rating."""
    per = lines.groupBy("rating").agg(F.count(F.lit(1)).alias("lines"))
    total = lines.select(F.count(F.lit(1))).scalar()
    return per.select("rating", "lines", percent_half_up("lines", total).alias("line_pct"))


def restaurant_activity_span(lines: DataFrame) -> DataFrame:
    """First and last selling day, active days and lines per restaurant.

    Lines are first reduced to one row per (restaurant, day), so the day
    count needs no distinct aggregate over raw lines.
    """
    per_day = lines.groupBy("restaurant_name", "order_date").agg(
        F.count(F.lit(1)).alias("n"))
    return per_day.groupBy("restaurant_name").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("n").cast("long").alias("total_orders"))


def dish_price_dispersion(lines: DataFrame) -> DataFrame:
    """Spread of one dish's price across restaurants.

    The lower median is found from the dish's price histogram: a running
    count over distinct prices, so no dish's lines are gathered in one place.
    """
    hist = lines.groupBy("dish_name", "price_inr").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("dish_name").orderBy("price_inr")
    hist = hist.withColumn("__upto", F.sum("n").over(
        w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "__lines", F.sum("n").over(Window.partitionBy("dish_name")))
    median = hist.groupBy("dish_name").agg(
        F.min(F.when(F.col("__upto") * 2 >= F.col("__lines"), F.col("price_inr")))
        .cast(PRICE).alias("median_price"),
        F.min("price_inr").alias("min_price"),
        F.max("price_inr").alias("max_price"),
        F.sum("n").cast("long").alias("lines"))
    spread = lines.groupBy("dish_name", "restaurant_name").agg(F.lit(1).alias("one")) \
        .groupBy("dish_name").agg(F.count(F.lit(1)).alias("restaurants"))
    return median.join(spread, "dish_name").select(
        "dish_name", "lines", "restaurants", "min_price", "median_price", "max_price")


def price_band_monthly_trend(lines: DataFrame, edges=PRICE_BAND_EDGES) -> DataFrame:
    """Lines and revenue per price band and month, with the band's share of the month.

    Shows customers moving between price points over time.
    """
    per = lines.groupBy(F.year("order_date").cast("int").alias("year"),
                        F.month("order_date").cast("int").alias("month"),
                        band_index("price_inr", edges).alias("band")).agg(*order_totals())
    month_total = F.sum("total_orders").over(Window.partitionBy("year", "month"))
    lower, upper = band_bounds("band", edges)
    return per.select("year", "month", "band", lower.alias("lower_bound"),
                      upper.alias("upper_bound"), "total_orders", "total_revenue",
                      percent_half_up("total_orders", month_total).alias("order_share_pct"))


def restaurant_rating_trend(lines: DataFrame) -> DataFrame:
    """Each restaurant's monthly mean rating and its change from its previous month.

    The previous month is the restaurant's previous month with lines (gaps
    skipped, across year ends); months without rated lines have a null mean.
    """
    per = lines.groupBy("restaurant_name", F.year("order_date").cast("int").alias("year"),
                        F.month("order_date").cast("int").alias("month")).agg(*rating_parts())
    per = per.select("restaurant_name", "year", "month", "rated_lines", avg_rating())
    w = Window.partitionBy("restaurant_name").orderBy("year", "month")
    with_prev = per.withColumn("prev_avg_rating", F.lag("avg_rating").over(w))
    return with_prev.select(
        "restaurant_name", "year", "month", "rated_lines", "avg_rating", "prev_avg_rating",
        (F.col("avg_rating") - F.col("prev_avg_rating")).alias("rating_change"))


MENU_MONTH = ("restaurant_name", "dish_name", "year", "month")


def menu_prices(lines: DataFrame) -> DataFrame:
    """Typical price, price of the month before and lines of each (restaurant, dish) per month.

    The typical price is the lower median of the month's line prices (the
    least price with at least half of the lines at or below it), found from a
    per-month price histogram.  The month before is the previous one with lines.
    """
    keys = MENU_MONTH
    hist = lines.groupBy("restaurant_name", "dish_name",
                         F.year("order_date").cast("int").alias("year"),
                         F.month("order_date").cast("int").alias("month"),
                         "price_inr").agg(F.count(F.lit(1)).alias("n"))
    within = Window.partitionBy(*keys).orderBy("price_inr")
    hist = (hist.withColumn("__upto", F.sum("n").over(
                within.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("__lines", F.sum("n").over(Window.partitionBy(*keys))))
    typical = hist.groupBy(*keys).agg(
        F.min(F.when(F.col("__upto") * 2 >= F.col("__lines"), F.col("price_inr")))
        .cast(PRICE).alias("price_inr"), F.sum("n").alias("lines"))
    by_dish = Window.partitionBy("restaurant_name", "dish_name").orderBy("year", "month")
    return typical.withColumn("prev_price_inr", F.lag("price_inr").over(by_dish))


def dish_menu_price_changes(lines: DataFrame) -> DataFrame:
    """Months in which a restaurant's typical price for a dish changed (see ``menu_prices``).

    change_pct is the change in percent, rounded half up by magnitude.
    """
    with_prev = menu_prices(lines)
    change = ratio_half_up((F.col("price_inr") - F.col("prev_price_inr")) * F.lit(100),
                           F.col("prev_price_inr"), 10, 2)
    return with_prev.where(F.col("price_inr") != F.col("prev_price_inr")).select(
        *MENU_MONTH, "prev_price_inr", "price_inr", change.alias("change_pct"))


RESPONSE_MONTHS = 3


def price_change_response(lines: DataFrame, months: int = RESPONSE_MONTHS) -> DataFrame:
    """Orders of a dish at a restaurant in the months before and after its price changed.

    The month of the change counts as after.  Changes too close to the first
    or last month of all lines are left out, as one side would be cut short.
    """
    month = month_index(F.year("order_date"), F.month("order_date"))
    span = lines.select(F.struct(F.min(month).alias("first"), F.max(month).alias("last"))).scalar()
    t = F.col("t")
    by_dish = Window.partitionBy("restaurant_name", "dish_name").orderBy("t")
    counted = (menu_prices(lines).withColumn("t", month_index("year", "month"))
               .withColumn("before", F.sum("lines").over(by_dish.rangeBetween(-months, -1)))
               .withColumn("after", F.sum("lines").over(by_dish.rangeBetween(0, months - 1))))
    return counted.where((F.col("price_inr") != F.col("prev_price_inr"))
                         & (t - months >= span.getField("first"))
                         & (t + months - 1 <= span.getField("last"))).select(
        "restaurant_name", "dish_name", month_start("t").alias("change_month"),
        F.col("prev_price_inr").alias("old_price"), F.col("price_inr").alias("new_price"),
        F.coalesce("before", F.lit(0)).cast("long").alias("orders_before"),
        F.col("after").cast("long").alias("orders_after"))


def dish_rating_by_price_band(lines: DataFrame, edges=PRICE_BAND_EDGES) -> DataFrame:
    """Each dish's lines and mean rating per fixed price band.

    Shows whether pricier versions of a dish (larger portions, premium
    outlets) rate better.  Bands as in ``orders_by_price_range``.
    """
    per = lines.groupBy("dish_name", band_index("price_inr", edges).alias("band")).agg(
        F.count(F.lit(1)).alias("total_orders"), *rating_parts())
    return per.select("dish_name", "band", "total_orders", "rated_lines", avg_rating())


# Reference SQL over the raw tables, built on the clean-lines definition.

def _top_sql(item: str, metric: str) -> str:
    return CLEAN_LINES_CTE + f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY {metric} DESC, {item}) AS INTEGER) AS rank,
         {item}, total_orders, total_revenue
  FROM (SELECT {item}, CAST(count(*) AS BIGINT) AS total_orders,
               CAST(sum(price_inr) AS DECIMAL(22,2)) AS total_revenue
        FROM clean_lines GROUP BY {item}))
WHERE rank <= 10"""


TOP_RESTAURANTS_BY_ORDERS_SQL = _top_sql("restaurant_name", "total_orders")
TOP_RESTAURANTS_BY_REVENUE_SQL = _top_sql("restaurant_name", "total_revenue")
TOP_DISHES_BY_ORDERS_SQL = _top_sql("dish_name", "total_orders")
TOP_DISHES_BY_REVENUE_SQL = _top_sql("dish_name", "total_revenue")

CUISINE_PERFORMANCE_SQL = CLEAN_LINES_CTE + f"""
SELECT category AS cuisine, CAST(count(*) AS BIGINT) AS total_orders,
       {ratio_sql("sum(rating)", "count(rating)")} AS avg_rating
FROM clean_lines GROUP BY category ORDER BY total_orders DESC"""

BUSY_RESTAURANTS_SQL = CLEAN_LINES_CTE + f"""
SELECT restaurant_name, CAST(count(*) AS BIGINT) AS total_orders,
       CAST(sum(price_inr) AS DECIMAL(22,2)) AS total_revenue,
       {ratio_sql("sum(rating)", "count(rating)")} AS avg_rating
FROM clean_lines GROUP BY restaurant_name HAVING count(*) >= 100"""

WEIGHTED_CUISINE_RATING_SQL = CLEAN_LINES_CTE + f"""
SELECT category,
       CAST(count(*) FILTER (WHERE rating IS NOT NULL AND rating_count > 0) AS BIGINT)
         AS rated_lines,
       {ratio_sql(
           "sum(CASE WHEN rating IS NOT NULL AND rating_count > 0 THEN rating * rating_count END)",
           "sum(CASE WHEN rating IS NOT NULL AND rating_count > 0 THEN rating_count END)")}
         AS weighted_rating
FROM clean_lines GROUP BY category"""


def _band_sql(col: str = "price_inr") -> str:
    return "(" + " + ".join(
        f"CASE WHEN {col} >= {e} THEN 1 ELSE 0 END" for e in PRICE_BAND_EDGES) + ")"


def _bound_sql(offset: int) -> str:
    whens = " ".join(f"WHEN {i - offset} THEN {e}" for i, e in enumerate(PRICE_BAND_EDGES, 1))
    return f"CAST(CASE band {whens} END AS DECIMAL(12,2))"


ORDERS_BY_PRICE_RANGE_SQL = CLEAN_LINES_CTE + f"""
SELECT band, {_bound_sql(0)} AS lower_bound, {_bound_sql(1)} AS upper_bound,
       total_orders, total_revenue
FROM (SELECT CAST({_band_sql()} AS INTEGER) AS band, CAST(count(*) AS BIGINT) AS total_orders,
             CAST(sum(price_inr) AS DECIMAL(22,2)) AS total_revenue
      FROM clean_lines GROUP BY 1)"""

PRICE_BAND_BY_CUISINE_SQL = CLEAN_LINES_CTE + f"""
SELECT category, band, total_orders,
       {percent_sql("total_orders", "sum(total_orders) OVER (PARTITION BY category)")}
         AS band_share_pct
FROM (SELECT category, CAST({_band_sql()} AS INTEGER) AS band,
             CAST(count(*) AS BIGINT) AS total_orders
      FROM clean_lines GROUP BY 1, 2)"""

RATING_DISTRIBUTION_SQL = CLEAN_LINES_CTE + f"""
SELECT rating, CAST(count(*) AS BIGINT) AS lines,
       {percent_sql("count(*)", "(SELECT count(*) FROM clean_lines)")} AS line_pct
FROM clean_lines GROUP BY rating"""

RESTAURANT_ACTIVITY_SPAN_SQL = CLEAN_LINES_CTE + """
SELECT restaurant_name, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CAST(count(DISTINCT order_date) AS BIGINT) AS active_days,
       CAST(count(*) AS BIGINT) AS total_orders
FROM clean_lines GROUP BY restaurant_name"""

DISH_PRICE_DISPERSION_SQL = CLEAN_LINES_CTE + """
, ranked AS (
  SELECT dish_name, price_inr,
         row_number() OVER (PARTITION BY dish_name ORDER BY price_inr) AS position,
         count(*) OVER (PARTITION BY dish_name) AS lines
  FROM clean_lines)
SELECT dish_name, CAST(count(*) AS BIGINT) AS lines,
       CAST((SELECT count(DISTINCT restaurant_name) FROM clean_lines c
             WHERE c.dish_name = r.dish_name) AS BIGINT) AS restaurants,
       min(price_inr) AS min_price,
       min(CASE WHEN 2 * position >= lines THEN price_inr END) AS median_price,
       max(price_inr) AS max_price
FROM ranked r GROUP BY dish_name"""

PRICE_BAND_MONTHLY_TREND_SQL = CLEAN_LINES_CTE + f"""
SELECT year, month, band, {_bound_sql(0)} AS lower_bound, {_bound_sql(1)} AS upper_bound,
       total_orders, total_revenue,
       {percent_sql("total_orders", "sum(total_orders) OVER (PARTITION BY year, month)")}
         AS order_share_pct
FROM (SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
             CAST({_band_sql()} AS INTEGER) AS band, CAST(count(*) AS BIGINT) AS total_orders,
             CAST(sum(price_inr) AS DECIMAL(22,2)) AS total_revenue
      FROM clean_lines GROUP BY 1, 2, 3)"""

RESTAURANT_RATING_TREND_SQL = CLEAN_LINES_CTE + f"""
, monthly AS (
  SELECT restaurant_name, CAST(year(order_date) AS INTEGER) AS year,
         CAST(month(order_date) AS INTEGER) AS month,
         CAST(count(rating) AS BIGINT) AS rated_lines,
         {ratio_sql("sum(rating)", "count(rating)")} AS avg_rating
  FROM clean_lines GROUP BY 1, 2, 3)
SELECT restaurant_name, year, month, rated_lines, avg_rating, prev_avg_rating,
       avg_rating - prev_avg_rating AS rating_change
FROM (SELECT *, lag(avg_rating) OVER (PARTITION BY restaurant_name ORDER BY year, month)
                AS prev_avg_rating FROM monthly)"""

DISH_MENU_PRICE_CHANGES_SQL = CLEAN_LINES_CTE + f"""
, ranked AS (
  SELECT restaurant_name, dish_name, CAST(year(order_date) AS INTEGER) AS year,
         CAST(month(order_date) AS INTEGER) AS month, price_inr,
         row_number() OVER w AS position, count(*) OVER (PARTITION BY restaurant_name, dish_name,
           year(order_date), month(order_date)) AS lines
  FROM clean_lines
  WINDOW w AS (PARTITION BY restaurant_name, dish_name, year(order_date), month(order_date)
               ORDER BY price_inr)),
typical AS (
  SELECT restaurant_name, dish_name, year, month,
         min(CASE WHEN 2 * position >= lines THEN price_inr END) AS price_inr
  FROM ranked GROUP BY 1, 2, 3, 4),
with_prev AS (
  SELECT *, lag(price_inr) OVER (PARTITION BY restaurant_name, dish_name ORDER BY year, month)
           AS prev_price_inr
  FROM typical)
SELECT restaurant_name, dish_name, year, month, prev_price_inr, price_inr,
       {ratio_sql("100 * (price_inr - prev_price_inr)", "prev_price_inr")} AS change_pct
FROM with_prev WHERE price_inr <> prev_price_inr"""

DISH_RATING_BY_PRICE_BAND_SQL = CLEAN_LINES_CTE + f"""
SELECT dish_name, CAST({_band_sql()} AS INTEGER) AS band, CAST(count(*) AS BIGINT) AS total_orders,
       CAST(count(rating) AS BIGINT) AS rated_lines,
       {ratio_sql("sum(rating)", "count(rating)")} AS avg_rating
FROM clean_lines GROUP BY 1, 2"""

PRICE_CHANGE_RESPONSE_SQL = CLEAN_LINES_CTE + """
, dated AS (
  SELECT restaurant_name, dish_name, price_inr, CAST(date_trunc('month', order_date) AS DATE) AS month
  FROM clean_lines),
typical AS (
  SELECT restaurant_name, dish_name, month, quantile_disc(price_inr, 0.5) AS price FROM dated GROUP BY 1, 2, 3),
changes AS (
  SELECT *, lag(price) OVER (PARTITION BY restaurant_name, dish_name ORDER BY month) AS old_price FROM typical)
SELECT c.restaurant_name, c.dish_name, c.month AS change_month, old_price, price AS new_price,
       count(*) FILTER (d.month < c.month) AS orders_before, count(*) FILTER (d.month >= c.month) AS orders_after
FROM changes c JOIN dated d ON d.restaurant_name = c.restaurant_name AND d.dish_name = c.dish_name
  AND d.month BETWEEN c.month - INTERVAL 3 MONTH AND c.month + INTERVAL 2 MONTH
WHERE price <> old_price AND c.month - INTERVAL 3 MONTH >= (SELECT min(month) FROM dated)
  AND c.month + INTERVAL 2 MONTH <= (SELECT max(month) FROM dated)
GROUP BY ALL"""
