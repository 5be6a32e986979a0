"""Checkouts: loyalty, delivery times, demand by hour, basket size and combinations.

Months, dates and hours of timestamps are taken in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thali.functions.calendar import iso_weekday, month_index, month_start, utc_date, utc_hour
from thali.functions.exact import percent_half_up, percent_sql, ratio_half_up, ratio_sql
from thali.operators.cleaning import CLEAN_LINES_CTE
from thali.sources.schemas import REVENUE

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE
HOURS_PER_WEEK = 168


def customer_retention(baskets: DataFrame) -> DataFrame:
    """Share of each month's new customers who order again in later months.

    A customer's months are gathered as a set, so one shuffle by customer
    finds both the first month and the months with a basket.  Guests and
    baskets without a time are left out.
    """
    placed = utc_date("placed_at")
    known = baskets.where(F.col("customer_id").isNotNull() & F.col("placed_at").isNotNull())
    months = known.groupBy("customer_id").agg(
        F.collect_set(month_index(F.year(placed), F.month(placed))).alias("months"))
    active = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("t"))
    counts = active.groupBy("cohort", (F.col("t") - F.col("cohort")).cast("int").alias("months_later")).agg(
        F.count(F.lit(1)).alias("active_customers"))
    # all customers of a cohort are active in its first month
    size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).select(
        month_start("cohort").alias("cohort_month"), "months_later", "cohort_size", "active_customers",
        percent_half_up("active_customers", "cohort_size").alias("retention_pct"))


def _with_city(baskets: DataFrame, localities: DataFrame) -> DataFrame:
    return baskets.join(localities.select("locality_id", "state", "city"), "locality_id")


def delivery_times_by_city_hour(baskets: DataFrame, localities: DataFrame) -> DataFrame:
    """Median and 90th percentile of delivery minutes per city and hour of the day.

    Baskets are reduced to a histogram of delivery times first, so a busy
    city costs its distinct times, not its baskets.  Nothing is interpolated.
    """
    keys = ["state", "city", "hour"]
    took = F.unix_micros("delivered_at") - F.unix_micros("placed_at")
    hist = (_with_city(baskets.where(F.col("delivered_at") >= F.col("placed_at")), localities)
            .groupBy("state", "city", utc_hour("placed_at").alias("hour"), took.alias("took"))
            .agg(F.count(F.lit(1)).alias("n")))
    group = Window.partitionBy(*keys)
    placed = (hist.withColumn("upto", F.sum("n").over(
                  group.orderBy("took").rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("deliveries", F.sum("n").over(group)))

    def least_with(percent: int) -> Column:
        return F.min(F.when(F.col("upto") * 100 >= F.col("deliveries") * percent, F.col("took"))) / MICROS_PER_MINUTE

    return placed.groupBy(*keys).agg(
        F.sum("n").cast("long").alias("deliveries"), least_with(50).alias("median_minutes"),
        least_with(90).alias("p90_minutes"))


def peak_deliveries_under_way(baskets: DataFrame, localities: DataFrame) -> DataFrame:
    """The most deliveries in progress at once per city, and the first moment with that many.

    Starts and ends are swept in time order.  A day's moments are swept by one
    task, and what is under way when it begins is the sum over the days before,
    so a busy city spreads over its days.  A delivery that ends when another
    starts doesn't overlap it.
    """
    city = ["state", "city"]
    took_place = baskets.where(F.col("delivered_at") > F.col("placed_at"))
    event = F.explode(F.array(F.struct(F.col("placed_at").alias("at"), F.lit(1).alias("change")),
                              F.struct(F.col("delivered_at").alias("at"), F.lit(-1).alias("change"))))
    moments = (_with_city(took_place, localities).select(*city, event.alias("e"))
               .groupBy(*city, F.unix_micros("e.at").alias("at")).agg(F.sum("e.change").alias("change"))
               .withColumn("day", F.floor(F.col("at") / MICROS_PER_DAY)))
    so_far = Window.partitionBy(*city, "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    days = (moments.withColumn("under_way", F.sum("change").over(so_far)).groupBy(*city, "day")
            .agg(F.sum("change").alias("change"), F.max(F.struct("under_way", -F.col("at"))).alias("peak")))
    before = Window.partitionBy(*city).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(before), F.lit(0))
    peaks = days.select(*city, F.struct((carried + F.col("peak.under_way")).alias("most"), F.col("peak.col2").alias("at")).alias("peak"))
    return peaks.groupBy(*city).agg(F.max("peak").alias("peak")).select(
        *city, F.col("peak.most").cast("long").alias("peak_deliveries"),
        F.timestamp_micros(-F.col("peak.at")).alias("peak_start"))


def hourly_city_demand(baskets: DataFrame, localities: DataFrame) -> DataFrame:
    """Mean and greatest number of baskets per city, weekday and hour.

    Every city has all hours of the week.  The mean is over all dates with
    that weekday between the first and the last date of any basket.
    """
    daily = (_with_city(baskets, localities)
             .groupBy("state", "city", utc_date("placed_at").alias("day"), utc_hour("placed_at").alias("hour"))
             .agg(F.count(F.lit(1)).alias("n")))
    span = daily.select(F.struct(F.min("day").alias("first"), F.max("day").alias("last"))).scalar()
    counted = (daily.where(F.col("day").isNotNull())
               .groupBy("state", "city", iso_weekday("day").alias("weekday"), "hour")
               .agg(F.sum("n").alias("total"), F.max("n").alias("most")))
    slot = F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1)))
    week = (daily.select("state", "city").distinct().select("state", "city", slot.alias("slot"))
            .select("state", "city", (F.floor(F.col("slot") / 24) + 1).cast("int").alias("weekday"),
                    (F.col("slot") % 24).cast("int").alias("hour")))
    first, last = span.getField("first"), span.getField("last")
    ahead = F.pmod(F.col("w.weekday") - iso_weekday(first), F.lit(7))
    dates = F.floor((F.date_diff(last, first) - ahead) / 7) + 1
    same = [F.col(f"w.{c}").eqNullSafe(F.col(f"c.{c}")) for c in ("state", "city", "weekday", "hour")]
    return week.alias("w").join(counted.alias("c"), same, "left").select(
        "w.state", "w.city", "w.weekday", "w.hour",
        (F.coalesce("total", F.lit(0)) / F.nullif(dates, F.lit(0))).cast("double").alias("avg_baskets"),
        F.coalesce("most", F.lit(0)).cast("long").alias("max_baskets"))


def monthly_basket_kpis(lines: DataFrame, basket_lines: DataFrame, baskets: DataFrame) -> DataFrame:
    """Baskets, dishes and spend per basket, and share of single-dish baskets per month."""
    per = lines.select("line_id", "price_inr").join(basket_lines, "line_id").groupBy("basket_id").agg(
        F.count(F.lit(1)).alias("dishes"), F.sum("price_inr").alias("spend"))
    placed = utc_date("placed_at")
    dated = per.join(baskets.where(F.col("placed_at").isNotNull()).select(
        "basket_id", F.trunc(placed, "month").alias("month")), "basket_id")
    totals = dated.groupBy("month").agg(
        F.count(F.lit(1)).alias("total_baskets"), F.sum("dishes").alias("dishes"),
        F.sum("spend").cast(REVENUE).alias("spend"), F.count_if(F.col("dishes") == 1).alias("single"))
    return totals.select(
        "month", "total_baskets", ratio_half_up("dishes", "total_baskets", 12).alias("dishes_per_basket"),
        ratio_half_up("spend", "total_baskets", 22).alias("spend_per_basket"),
        percent_half_up("single", "total_baskets").alias("single_dish_pct"))


def dishes_ordered_together(lines: DataFrame, basket_lines: DataFrame) -> DataFrame:
    """Pairs of dishes found in one basket, with their lift over chance.

    A dish counts once per basket.  Pairs come from joining baskets with
    themselves by id, so a very large basket can be split over tasks.
    """
    held = (lines.select("line_id", "dish_name")
            .join(basket_lines.where(F.col("basket_id").isNotNull()), "line_id")
            .select("basket_id", "dish_name").distinct().checkpoint())
    baskets = held.select(F.count_distinct("basket_id")).scalar()
    single = held.groupBy("dish_name").agg(F.count(F.lit(1)).cast("double").alias("n"))
    pairs = (held.withColumnRenamed("dish_name", "dish_a")
             .join(held.withColumnRenamed("dish_name", "dish_b"), "basket_id")
             .where(F.col("dish_a") < F.col("dish_b"))
             .groupBy("dish_a", "dish_b").agg(F.count(F.lit(1)).alias("baskets_together")))
    lift = F.col("baskets_together") * baskets / (F.col("n_a") * F.col("n_b"))
    return (pairs.join(single.toDF("dish_a", "n_a"), "dish_a").join(single.toDF("dish_b", "n_b"), "dish_b")
            .select("dish_a", "dish_b", "baskets_together", lift.alias("lift")))


# Reference SQL over the raw tables.

CUSTOMER_RETENTION_SQL = f"""
WITH placed AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', placed_at) AS DATE) AS month
  FROM baskets WHERE customer_id IS NOT NULL AND placed_at IS NOT NULL),
firsts AS (SELECT customer_id, min(month) AS cohort_month FROM placed GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later,
       any_value(cohort_size) AS cohort_size, count(*) AS active_customers,
       {percent_sql("count(*)", "any_value(cohort_size)")} AS retention_pct
FROM placed JOIN firsts USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY 1, 2"""

DELIVERY_TIMES_BY_CITY_HOUR_SQL = """
SELECT l.state, l.city, CAST(hour(placed_at) AS INTEGER) AS hour, count(*) AS deliveries,
       quantile_disc(epoch_us(delivered_at) - epoch_us(placed_at), 0.5) / 60000000 AS median_minutes,
       quantile_disc(epoch_us(delivered_at) - epoch_us(placed_at), 0.9) / 60000000 AS p90_minutes
FROM baskets JOIN localities l USING (locality_id)
WHERE delivered_at >= placed_at GROUP BY 1, 2, 3"""

HOURLY_CITY_DEMAND_SQL = """
WITH placed AS (
  SELECT l.state, l.city, CAST(placed_at AS DATE) AS day, hour(placed_at) AS hour
  FROM baskets JOIN localities l USING (locality_id)),
dates AS (
  SELECT isodow(day) AS weekday, count(*) AS dates
  FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM placed) GROUP BY 1),
week AS (
  SELECT state, city, w.weekday, h.hour
  FROM (SELECT DISTINCT state, city FROM placed), range(1, 8) w(weekday), range(0, 24) h(hour)),
daily AS (SELECT state, city, day, hour, count(*) AS n FROM placed GROUP BY ALL),
counted AS (
  SELECT state, city, isodow(day) AS weekday, hour, sum(n) AS total, max(n) AS most FROM daily GROUP BY ALL)
SELECT w.state, w.city, CAST(w.weekday AS INTEGER) AS weekday, CAST(w.hour AS INTEGER) AS hour,
       CAST(coalesce(total, 0) AS DOUBLE) / dates AS avg_baskets, coalesce(most, 0) AS max_baskets
FROM week w LEFT JOIN dates USING (weekday) LEFT JOIN counted c
  ON w.state IS NOT DISTINCT FROM c.state AND w.city IS NOT DISTINCT FROM c.city
     AND w.weekday = c.weekday AND w.hour = c.hour"""

MONTHLY_BASKET_KPIS_SQL = CLEAN_LINES_CTE + f"""
, filled AS (
  SELECT basket_id, count(*) AS dishes, sum(price_inr) AS spend
  FROM clean_lines JOIN basket_lines USING (line_id) GROUP BY 1)
SELECT CAST(date_trunc('month', placed_at) AS DATE) AS month, count(*) AS total_baskets,
       {ratio_sql("sum(dishes)", "count(*)", 12)} AS dishes_per_basket,
       {ratio_sql("sum(spend)", "count(*)", 22)} AS spend_per_basket,
       {percent_sql("count(*) FILTER (dishes = 1)", "count(*)")} AS single_dish_pct
FROM filled JOIN baskets USING (basket_id) WHERE placed_at IS NOT NULL GROUP BY 1"""

DISHES_ORDERED_TOGETHER_SQL = CLEAN_LINES_CTE + """
, held AS (
  SELECT DISTINCT basket_id, dish_name
  FROM clean_lines JOIN basket_lines USING (line_id) WHERE basket_id IS NOT NULL),
single AS (SELECT dish_name, count(*) AS n FROM held GROUP BY 1)
SELECT a.dish_name AS dish_a, b.dish_name AS dish_b, count(*) AS baskets_together,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT basket_id) FROM held)
         / (any_value(x.n) * any_value(y.n)) AS lift
FROM held a JOIN held b ON a.basket_id = b.basket_id AND a.dish_name < b.dish_name
JOIN single x ON x.dish_name = a.dish_name JOIN single y ON y.dish_name = b.dish_name
GROUP BY 1, 2"""

PEAK_DELIVERIES_UNDER_WAY_SQL = """
WITH under AS (
  SELECT state, city, placed_at, delivered_at FROM baskets JOIN localities USING (locality_id)
  WHERE delivered_at > placed_at),
moments AS (
  SELECT state, city, moment, sum(change) AS change FROM (
    SELECT state, city, placed_at AS moment, 1 AS change FROM under
    UNION ALL SELECT state, city, delivered_at, -1 FROM under) GROUP BY ALL),
counted AS (SELECT *, sum(change) OVER (PARTITION BY state, city ORDER BY moment) AS n FROM moments)
SELECT state, city, CAST(n AS BIGINT) AS peak_deliveries, moment AS peak_start FROM counted
QUALIFY row_number() OVER (PARTITION BY state, city ORDER BY n DESC, moment) = 1"""
