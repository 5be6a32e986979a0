"""Outlet listing, its change log and how order lines relate to outlets.

Change events are deduplicated by ``change_id`` (a re-sent event is an exact
copy), events for unknown outlets are ignored, and events apply in
(changed_at, change_id) order, the last applicable one winning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thali.functions.calendar import month_index, utc_date, utc_midnight
from thali.functions.exact import percent_half_up
from thali.functions.measures import avg_rating, order_totals, rating_parts
from thali.functions.text import trim_pad
from thali.operators.cleaning import CLEAN_LINES_CTE
from thali.sources.schemas import REVENUE

CURRENT_COLUMNS = ("outlet_id", "restaurant_name", "locality_id", "city", "cost_for_two",
                   "cuisines", "veg_only", "is_open")

# Attributes carried by each kind of change event.
EVENT_ATTRIBUTES = {
    "rename": ("restaurant_name",),
    "cost_update": ("cost_for_two",),
    "cuisine_update": ("cuisines",),
    "close": ("is_open",),
    "reopen": ("is_open",),
}


def applicable_changes(outlets: DataFrame, changes: DataFrame) -> DataFrame:
    """Change events counted once and limited to listed outlets."""
    unique = changes.dropDuplicates(["change_id"])
    return unique.join(outlets.select("outlet_id"), "outlet_id", "left_semi")


def _last_event(types: tuple[str, ...], *fields: str) -> Column:
    """Latest event of the given types as a struct, by (changed_at, change_id)."""
    return F.max(F.when(F.col("change_type").isin(*types),
                        F.struct("changed_at", "change_id", *fields)))


def current_outlets(outlets: DataFrame, changes: DataFrame) -> DataFrame:
    """Each outlet's details after applying all of its change events."""
    events = applicable_changes(outlets, changes)
    latest = events.groupBy("outlet_id").agg(
        _last_event(("rename",), "restaurant_name").alias("rename"),
        _last_event(("cost_update",), "cost_for_two").alias("cost"),
        _last_event(("cuisine_update",), "cuisines").alias("cuisine"),
        _last_event(("close", "reopen"), "is_open").alias("status"))
    joined = outlets.join(latest, "outlet_id", "left")
    return joined.select(
        "outlet_id",
        trim_pad(F.when(F.col("rename").isNotNull(), F.col("rename.restaurant_name"))
                 .otherwise(F.col("restaurant_name"))).alias("restaurant_name"),
        "locality_id", "city",
        F.when(F.col("cost").isNotNull(), F.col("cost.cost_for_two"))
        .otherwise(F.col("cost_for_two")).alias("cost_for_two"),
        F.when(F.col("cuisine").isNotNull(), F.col("cuisine.cuisines"))
        .otherwise(F.col("cuisines")).alias("cuisines"),
        "veg_only",
        F.when(F.col("status").isNotNull(), F.col("status.is_open"))
        .otherwise(F.lit(True)).alias("is_open"))


def outlet_history(outlets: DataFrame, changes: DataFrame) -> DataFrame:
    """Outlet details as validity intervals.

    A version starts at midnight UTC of ``listed_on`` and at every later
    distinct ``changed_at``; earlier events fold into the first version.
    The listing and the events form one timeline per outlet, and each
    attribute is carried forward from its latest event along it.
    """
    listed = outlets.select(
        "outlet_id", utc_midnight("listed_on").alias("listed_at"),
        trim_pad("restaurant_name").alias("base_name"),
        F.col("cost_for_two").alias("base_cost"), F.col("cuisines").alias("base_cuisines"))
    events = applicable_changes(outlets, changes).join(
        listed.select("outlet_id", "listed_at"), "outlet_id")
    timeline = events.select(
        "outlet_id", F.greatest("changed_at", "listed_at").alias("valid_from"),
        F.col("changed_at").alias("at"), "change_id", "change_type",
        "restaurant_name", "cost_for_two", "cuisines", "is_open").unionByName(
        listed.select(
            "outlet_id", F.col("listed_at").alias("valid_from"),
            F.col("listed_at").alias("at"), F.lit(None).cast("long").alias("change_id"),
            F.lit(None).cast("string").alias("change_type"),
            F.lit(None).cast("string").alias("restaurant_name"),
            F.lit(None).cast("int").alias("cost_for_two"),
            F.lit(None).cast("array<string>").alias("cuisines"),
            F.lit(None).cast("boolean").alias("is_open")))
    order = [F.col("valid_from"), F.col("at"), F.col("change_id").asc_nulls_first()]
    upto = Window.partitionBy("outlet_id").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)

    def carried(types: tuple[str, ...], field: str) -> Column:
        return F.last(F.when(F.col("change_type").isin(*types), F.struct(field)),
                      ignorenulls=True).over(upto)

    latest_first = Window.partitionBy("outlet_id", "valid_from").orderBy(
        F.col("at").desc(), F.col("change_id").desc_nulls_last())
    filled = timeline.select(
        "outlet_id", "valid_from",
        carried(("rename",), "restaurant_name").alias("rename"),
        carried(("cost_update",), "cost_for_two").alias("cost"),
        carried(("cuisine_update",), "cuisines").alias("cuisine"),
        carried(("close", "reopen"), "is_open").alias("status"),
        F.row_number().over(latest_first).alias("__last"))
    versions = filled.where(F.col("__last") == 1).join(listed, "outlet_id")
    by_outlet = Window.partitionBy("outlet_id").orderBy("valid_from")
    next_start = F.lead("valid_from").over(by_outlet)
    return versions.select(
        "outlet_id", "valid_from", next_start.alias("valid_to"),
        F.when(F.col("rename").isNotNull(), trim_pad(F.col("rename.restaurant_name")))
        .otherwise(F.col("base_name")).alias("restaurant_name"),
        F.when(F.col("cost").isNotNull(), F.col("cost.cost_for_two"))
        .otherwise(F.col("base_cost")).alias("cost_for_two"),
        F.when(F.col("cuisine").isNotNull(), F.col("cuisine.cuisines"))
        .otherwise(F.col("base_cuisines")).alias("cuisines"),
        F.when(F.col("status").isNotNull(), F.col("status.is_open"))
        .otherwise(F.lit(True)).alias("is_open"),
        next_start.isNull().alias("is_current"))


def outlet_open_days(lines: DataFrame, outlets: DataFrame, history: DataFrame) -> DataFrame:
    """Days each outlet was open up to the last order date, and its orders per open day.

    A date counts when the outlet was open at any moment of it.  Open versions
    become date ranges that start after all earlier ones end, so a day on
    which an outlet closes and reopens counts once.  The rate is over the days
    since the first order date of all lines.
    """
    span = lines.select(F.struct(F.min("order_date").alias("first"), F.max("order_date").alias("last"))).scalar()
    first, last = span.getField("first"), span.getField("last")
    until = utc_date(F.timestamp_micros(F.unix_micros("valid_to") - 1))
    earlier = Window.partitionBy("outlet_id").orderBy("valid_from").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (history.where(F.col("is_open") & F.col("valid_from").isNotNull())
              .select("outlet_id", "valid_from", utc_date("valid_from").alias("start"),
                      F.least(until, last).alias("end"))
              .withColumn("start", F.greatest("start", F.date_add(F.max("end").over(earlier), 1)))
              .where(F.col("start") <= F.col("end")).select("outlet_id", "start", "end"))
    days = ranges.groupBy("outlet_id").agg(
        F.sum(F.date_diff("end", "start") + 1).alias("open_days"),
        F.sum(F.greatest(F.date_diff("end", F.greatest("start", first)) + 1, F.lit(0))).alias("rated_days"))
    orders = (lines.where(F.col("outlet_id").isNotNull()).groupBy("outlet_id", "order_date")
              .agg(F.count(F.lit(1)).alias("n")).join(ranges, "outlet_id")
              .where(F.col("order_date").between(F.col("start"), F.col("end")))
              .groupBy("outlet_id").agg(F.sum("n").alias("total_orders")))
    return (outlets.select("outlet_id").join(days, "outlet_id", "left").join(orders, "outlet_id", "left")
            .fillna(0, ["open_days", "rated_days", "total_orders"])
            .select("outlet_id", "open_days", "total_orders",
                    (F.col("total_orders") / F.nullif("rated_days", F.lit(0))).alias("orders_per_open_day")))


ENRICHED_LINE = ("line_id", "order_date", "state", "city", "location", "restaurant_name", "category", "dish_name",
                 "price_inr", "rating", "rating_count", "outlet_id")


def enriched_order_lines(lines: DataFrame, outlets: DataFrame, history: DataFrame,
                         localities: DataFrame) -> DataFrame:
    """Every line with its outlet's details in force at midnight UTC of the order date.

    Dates before an outlet's first version take that version.  Lines without
    an outlet id skip the join, so they don't gather in one task.
    """
    first = F.min("valid_from").over(Window.partitionBy("outlet_id"))
    details = outlets.select("outlet_id", "veg_only", "locality_id").join(
        localities.select("locality_id", "city_tier"), "locality_id", "left")
    versions = (history.withColumn("since", F.when(F.col("valid_from") != first, F.col("valid_from")))
                .join(details, "outlet_id")
                .select(F.col("outlet_id").alias("id"), "since", "valid_to",
                        F.col("restaurant_name").alias("outlet_name"), "cost_for_two", "is_open",
                        F.get("cuisines", F.lit(0)).alias("main_cuisine"), "veg_only", "city_tier"))
    at = utc_midnight("order_date")
    in_force = ((F.col("outlet_id") == F.col("id")) & (F.col("since").isNull() | (F.col("since") <= at))
                & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    lines = lines.select(*ENRICHED_LINE)
    known = lines.where(F.col("outlet_id").isNotNull()).join(versions, in_force, "left").drop(
        "id", "since", "valid_to")
    return known.unionByName(lines.where(F.col("outlet_id").isNull()), allowMissingColumns=True)


def outlet_name_mismatch(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Lines whose restaurant name differs from the outlet's name on the order date.

    Each line meets only the versions of its own outlet (an equi-join on
    outlet_id) and keeps the one in force at midnight UTC of its order
    date; dates before the first version use the first version.
    """
    first = F.min("valid_from").over(Window.partitionBy("outlet_id"))
    versions = history.select(
        "outlet_id", "valid_from", "valid_to",
        F.col("restaurant_name").alias("expected_name"),
        (F.col("valid_from") == first).alias("is_first"))
    at = utc_midnight("order_date")
    in_force = ((F.col("valid_from") <= at)
                & (F.col("valid_to").isNull() | (F.col("valid_to") > at))) | (
        F.col("is_first") & (at < F.col("valid_from")))
    matched = lines.where(F.col("outlet_id").isNotNull()).select(
        "line_id", "outlet_id", "order_date", "restaurant_name").join(
        versions, "outlet_id").where(in_force)
    return matched.where(F.col("restaurant_name") != F.col("expected_name")).select(
        "line_id", "outlet_id", "order_date", "restaurant_name", "expected_name")


def _place_name(c: str) -> Column:
    """Lower-cased text without white space at its ends."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def recover_outlet_ids(lines: DataFrame, outlets: DataFrame, history: DataFrame) -> DataFrame:
    """Find the outlet of lines without a known outlet id, by name on the order date and place.

    Lines are first reduced to their distinct names, places and dates, so a
    busy restaurant meets its candidate outlets once a day, not once a line.
    """
    key = ["state", "city", "location", "restaurant_name"]
    known = outlets.select("outlet_id").distinct().withColumn("known", F.lit(True))
    without = lines.where(F.col("outlet_id").isNull()).unionByName(
        lines.where(F.col("outlet_id").isNotNull()).join(known, "outlet_id", "left_anti"))
    lost = without.select("line_id", "order_date", *[_place_name(c).alias(c) for c in key])
    first = F.min("valid_from").over(Window.partitionBy("outlet_id"))
    versions = (history.withColumn("since", F.when(F.col("valid_from") != first, F.col("valid_from")))
                .select("outlet_id", "since", "valid_to", "restaurant_name")
                .join(outlets.select("outlet_id", "state", "city", "location"), "outlet_id")
                .select("outlet_id", "since", "valid_to", *[_place_name(c).alias(c) for c in key]))
    at = utc_midnight("order_date")
    found = (lost.select("order_date", *key).distinct().join(versions, key)
             .where((F.col("since").isNull() | (F.col("since") <= at))
                    & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
             .groupBy("order_date", *key)
             .agg(F.count_distinct("outlet_id").alias("n"), F.min("outlet_id").alias("candidate")))
    n = F.coalesce("n", F.lit(0))
    return lost.join(found, ["order_date", *key], "left").select(
        "line_id", n.cast("long").alias("candidates"),
        F.when(n == 1, "recovered").when(n > 1, "ambiguous").otherwise("unmatched").alias("status"),
        F.when(n == 1, F.col("candidate")).alias("recovered_outlet_id"))


def orphan_outlet_lines(lines: DataFrame, outlets: DataFrame) -> DataFrame:
    """Clean lines naming an outlet id that the listing does not know."""
    named = lines.where(F.col("outlet_id").isNotNull())
    return named.join(outlets.select("outlet_id"), "outlet_id", "left_anti").select(
        "line_id", "outlet_id", "batch_id", "restaurant_name")


def chain_names(outlets: DataFrame) -> DataFrame:
    """Trimmed names carried by at least two distinct outlets."""
    named = outlets.select(trim_pad("restaurant_name").alias("restaurant_name"), "outlet_id")
    per_name = named.groupBy("restaurant_name").agg(
        F.count_distinct("outlet_id").alias("outlets"))
    return per_name.where(F.col("outlets") >= 2).select("restaurant_name")


def chain_vs_independent(lines: DataFrame, outlets: DataFrame) -> DataFrame:
    """Orders, revenue and restaurant count for chain against independent names.

    Lines are reduced to one row per name before meeting the chain list.
    """
    per_name = lines.groupBy("restaurant_name").agg(*order_totals())
    chains = chain_names(outlets).withColumn("is_chain", F.lit(True))
    kinds = per_name.join(chains, "restaurant_name", "left").withColumn(
        "kind", F.when(F.col("is_chain"), "chain").otherwise("independent"))
    return kinds.groupBy("kind").agg(
        F.sum("total_orders").cast("long").alias("total_orders"),
        F.sum("total_revenue").cast(REVENUE).alias("total_revenue"),
        F.count(F.lit(1)).alias("restaurants"))


def _per_outlet(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("outlet_id").isNotNull()).groupBy("outlet_id").agg(
        *order_totals(), *rating_parts())


def cost_band(cost: Column) -> Column:
    """Cost-for-two band of an outlet."""
    return (F.when(cost.isNull(), "unknown").when(cost < 300, "under_300")
            .when(cost < 600, "300_599").when(cost < 1000, "600_999").otherwise("1000_plus"))


def outlet_cost_band_performance(lines: DataFrame, current: DataFrame) -> DataFrame:
    """Orders, revenue and rating by the outlet's current cost-for-two band."""
    per = _per_outlet(lines).join(current.select("outlet_id", "cost_for_two"), "outlet_id")
    banded = per.groupBy(cost_band(F.col("cost_for_two")).alias("cost_band")).agg(
        F.sum("total_orders").cast("long").alias("total_orders"),
        F.sum("total_revenue").cast(REVENUE).alias("total_revenue"),
        F.sum("rating_sum").alias("rating_sum"),
        F.sum("rated_lines").alias("rated_lines"))
    return banded.select("cost_band", "total_orders", "total_revenue", avg_rating())


def city_tier_performance(lines: DataFrame, outlets: DataFrame,
                          localities: DataFrame) -> DataFrame:
    """Orders, revenue and outlet count by city tier of the outlet's locality."""
    per = _per_outlet(lines).join(outlets.select("outlet_id", "locality_id"), "outlet_id") \
        .join(localities.select("locality_id", "city_tier"), "locality_id")
    return per.groupBy("city_tier").agg(
        F.sum("total_orders").cast("long").alias("total_orders"),
        F.sum("total_revenue").cast(REVENUE).alias("total_revenue"),
        F.count(F.lit(1)).alias("outlet_count"))


CLOSURE_WINDOW_MONTHS = 3


def outlet_closure_impact(lines: DataFrame, outlets: DataFrame, changes: DataFrame,
                          months: int = CLOSURE_WINDOW_MONTHS) -> DataFrame:
    """Orders around each outlet closure, at the outlet and at its name's other outlets.

    For every close event (copies counted once, listed outlets only) the
    outlet's name is its name in force at the close (from the history).
    Orders are counted in the ``months`` calendar months before and after
    the month of the close, for the outlet itself and for the other
    outlets carrying the same name, to see whether demand moves to sibling
    outlets.  Lines without an outlet id may belong to either, so they count
    for neither.  Lines are first reduced to monthly counts per outlet and per
    name; each close expands to its few months, so every join is on keys.
    """
    month = (F.year("order_date") * 12 + F.month("order_date") - 1).alias("t")
    lines = lines.where(F.col("outlet_id").isNotNull())
    per_outlet = lines.groupBy("outlet_id", month).agg(F.count(F.lit(1)).alias("outlet_orders"))
    per_name = lines.groupBy("restaurant_name", month).agg(F.count(F.lit(1)).alias("name_orders"))
    # the outlet's own lines under that name, to leave only its siblings
    own_named = lines.groupBy(
        "restaurant_name", "outlet_id", month).agg(F.count(F.lit(1)).alias("own_named"))
    history = outlet_history(outlets, changes).select("outlet_id", "valid_from", "valid_to",
                                                      "restaurant_name")
    closes = applicable_changes(outlets, changes).where(F.col("change_type") == "close").select(
        "outlet_id", "change_id", F.col("changed_at").alias("closed_at"))
    named = closes.join(history, "outlet_id").where(
        (F.col("valid_from") <= F.col("closed_at"))
        & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("closed_at"))))
    close_month = month_index(F.year(utc_date("closed_at")), F.month(utc_date("closed_at")))
    offsets = [o for o in range(-months, months + 1) if o != 0]
    around = named.select(
        "outlet_id", "change_id", "closed_at", "restaurant_name",
        F.explode(F.array(*[F.lit(o) for o in offsets])).alias("offset"),
    ).withColumn("t", close_month + F.col("offset"))
    counted = (around.join(per_outlet, ["outlet_id", "t"], "left")
               .join(per_name, ["restaurant_name", "t"], "left")
               .join(own_named, ["restaurant_name", "outlet_id", "t"], "left")
               .fillna(0, ["outlet_orders", "name_orders", "own_named"]))
    siblings = F.col("name_orders") - F.col("own_named")
    before = F.col("offset") < 0
    return counted.groupBy("outlet_id", "change_id", "closed_at", "restaurant_name").agg(
        F.sum(F.when(before, F.col("outlet_orders")).otherwise(0)).cast("long")
        .alias("outlet_orders_before"),
        F.sum(F.when(~before, F.col("outlet_orders")).otherwise(0)).cast("long")
        .alias("outlet_orders_after"),
        F.sum(F.when(before, siblings).otherwise(0)).cast("long").alias("sibling_orders_before"),
        F.sum(F.when(~before, siblings).otherwise(0)).cast("long").alias("sibling_orders_after"))


def cuisine_mix_by_city_tier(lines: DataFrame, outlets: DataFrame,
                             localities: DataFrame) -> DataFrame:
    """Each cuisine's share of the orders of tier 1, 2 and 3 cities.

    Lines count when their outlet is listed and its locality known (as in
    ``city_tier_performance``).  Lines are reduced to one row per (outlet,
    cuisine) before meeting the listing and the geography.
    """
    per = lines.where(F.col("outlet_id").isNotNull()).groupBy("outlet_id", "category").agg(
        F.count(F.lit(1)).alias("n"))
    tiered = per.join(outlets.select("outlet_id", "locality_id"), "outlet_id") \
        .join(localities.select("locality_id", "city_tier"), "locality_id")
    mix = tiered.groupBy("city_tier", "category").agg(
        F.sum("n").cast("long").alias("total_orders"))
    tier_total = F.sum("total_orders").over(Window.partitionBy("city_tier"))
    return mix.select("city_tier", "category", "total_orders",
                      percent_half_up("total_orders", tier_total).alias("order_share_pct"))


RENAME_WINDOW_MONTHS = 3


def outlet_rating_after_rename(lines: DataFrame, outlets: DataFrame, changes: DataFrame,
                               months: int = RENAME_WINDOW_MONTHS) -> DataFrame:
    """An outlet's mean rating in the months before and after each rename.

    For every rename event (copies counted once, listed outlets only) the
    old name is the outlet's name in force just before the event; renames at
    or before the outlet's listing have no earlier name and are left out.  Rated
    lines of the outlet are averaged, unweighted and rounded half up, over
    the ``months`` calendar months before and after the month of the rename.
    """
    month = (F.year("order_date") * 12 + F.month("order_date") - 1).alias("t")
    per_month = lines.where(F.col("outlet_id").isNotNull()).groupBy("outlet_id", month).agg(
        F.sum("rating").alias("rating_sum"), F.count("rating").alias("rated"))
    history = outlet_history(outlets, changes).select(
        "outlet_id", "valid_from", "valid_to", F.col("restaurant_name").alias("old_name"))
    renames = applicable_changes(outlets, changes).where(F.col("change_type") == "rename").select(
        "outlet_id", "change_id", F.col("changed_at").alias("renamed_at"),
        trim_pad("restaurant_name").alias("new_name"))
    named = renames.join(history, "outlet_id").where(
        (F.col("valid_from") < F.col("renamed_at"))
        & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("renamed_at"))))
    rename_month = month_index(F.year(utc_date("renamed_at")), F.month(utc_date("renamed_at")))
    offsets = [o for o in range(-months, months + 1) if o != 0]
    around = named.select(
        "outlet_id", "change_id", "renamed_at", "old_name", "new_name",
        F.explode(F.array(*[F.lit(o) for o in offsets])).alias("offset"),
    ).withColumn("t", rename_month + F.col("offset"))
    counted = around.join(per_month, ["outlet_id", "t"], "left")
    before = F.col("offset") < 0
    summed = counted.groupBy("outlet_id", "change_id", "renamed_at", "old_name", "new_name").agg(
        F.sum(F.when(before, F.col("rating_sum"))).alias("sum_before"),
        F.coalesce(F.sum(F.when(before, F.col("rated"))), F.lit(0)).cast("long")
        .alias("rated_before"),
        F.sum(F.when(~before, F.col("rating_sum"))).alias("sum_after"),
        F.coalesce(F.sum(F.when(~before, F.col("rated"))), F.lit(0)).cast("long")
        .alias("rated_after"))
    return summed.select(
        "outlet_id", "change_id", "renamed_at", "old_name", "new_name",
        "rated_before", avg_rating("sum_before", "rated_before").alias("avg_rating_before"),
        "rated_after", avg_rating("sum_after", "rated_after").alias("avg_rating_after"))


# Reference SQL over the raw tables.  Each version looks up its latest
# applicable event directly, instead of carrying values along a window.

def _latest_event_sql(kinds: str, field: str, bound: str) -> str:
    return (f"(SELECT e.{field} FROM events e WHERE e.outlet_id = o.outlet_id "
            f"AND e.change_type IN ({kinds}){bound} "
            f"ORDER BY e.changed_at DESC, e.change_id DESC LIMIT 1)")


def _has_event_sql(kinds: str, bound: str) -> str:
    return (f"EXISTS (SELECT 1 FROM events e WHERE e.outlet_id = o.outlet_id "
            f"AND e.change_type IN ({kinds}){bound})")


def _applied_sql(bound: str) -> str:
    def pick(kinds: str, field: str, fallback: str) -> str:
        return (f"CASE WHEN {_has_event_sql(kinds, bound)} "
                f"THEN {_latest_event_sql(kinds, field, bound)} ELSE {fallback} END")
    return f"""
       trim({pick("'rename'", "restaurant_name", "o.restaurant_name")}, ' ' || chr(9))
         AS restaurant_name,
       {pick("'cost_update'", "cost_for_two", "o.cost_for_two")} AS cost_for_two,
       {pick("'cuisine_update'", "cuisines", "o.cuisines")} AS cuisines,
       {pick("'close', 'reopen'", "is_open", "true")} AS is_open"""


_EVENTS_SQL = """events AS (
  SELECT DISTINCT ON (change_id) * FROM outlet_changes
  WHERE outlet_id IN (SELECT outlet_id FROM outlets))"""

CURRENT_OUTLETS_SQL = f"""
WITH {_EVENTS_SQL},
applied AS (
  SELECT o.outlet_id, o.locality_id, o.city, o.veg_only, {_applied_sql("")}
  FROM outlets o)
SELECT outlet_id, restaurant_name, locality_id, city, cost_for_two, cuisines, veg_only, is_open
FROM applied"""

OUTLET_HISTORY_CTE = f"""
WITH {_EVENTS_SQL},
starts AS (
  SELECT outlet_id, timezone('UTC', CAST(listed_on AS TIMESTAMP)) AS valid_from FROM outlets
  UNION
  SELECT e.outlet_id, e.changed_at FROM events e JOIN outlets o USING (outlet_id)
  WHERE e.changed_at > timezone('UTC', CAST(o.listed_on AS TIMESTAMP))),
history AS (
  SELECT s.outlet_id, s.valid_from,
         lead(s.valid_from) OVER (PARTITION BY s.outlet_id ORDER BY s.valid_from) AS valid_to,
         {_applied_sql(" AND e.changed_at <= s.valid_from")}
  FROM starts s JOIN outlets o USING (outlet_id))
"""

OUTLET_HISTORY_SQL = OUTLET_HISTORY_CTE + """
SELECT outlet_id, valid_from, valid_to, restaurant_name, cost_for_two, cuisines, is_open,
       valid_to IS NULL AS is_current
FROM history"""


def _outlet_reports_sql() -> dict[str, str]:
    from thali.functions.exact import ratio_sql
    mismatch = CLEAN_LINES_CTE + (
        "," + OUTLET_HISTORY_CTE.split("WITH", 1)[1] + """,
firsts AS (SELECT outlet_id, min(valid_from) AS first_from FROM history GROUP BY outlet_id)
SELECT l.line_id, l.outlet_id, l.order_date, l.restaurant_name, h.restaurant_name AS expected_name
FROM clean_lines l JOIN history h ON h.outlet_id = l.outlet_id
JOIN firsts f ON f.outlet_id = l.outlet_id
WHERE ((h.valid_from <= timezone('UTC', CAST(l.order_date AS TIMESTAMP))
        AND (h.valid_to IS NULL OR h.valid_to > timezone('UTC', CAST(l.order_date AS TIMESTAMP))))
       OR (h.valid_from = f.first_from
           AND timezone('UTC', CAST(l.order_date AS TIMESTAMP)) < h.valid_from))
  AND l.restaurant_name <> h.restaurant_name""")
    orphans = CLEAN_LINES_CTE + """
SELECT line_id, outlet_id, batch_id, restaurant_name FROM clean_lines
WHERE outlet_id IS NOT NULL AND outlet_id NOT IN (SELECT outlet_id FROM outlets)"""
    chains = CLEAN_LINES_CTE + """,
chain_names AS (
  SELECT trim(restaurant_name, ' ' || chr(9)) AS restaurant_name FROM outlets
  GROUP BY 1 HAVING count(DISTINCT outlet_id) >= 2)
SELECT CASE WHEN restaurant_name IN (SELECT restaurant_name FROM chain_names)
            THEN 'chain' ELSE 'independent' END AS kind,
       CAST(count(*) AS BIGINT) AS total_orders,
       CAST(sum(price_inr) AS DECIMAL(22,2)) AS total_revenue,
       CAST(count(DISTINCT restaurant_name) AS BIGINT) AS restaurants
FROM clean_lines GROUP BY 1"""
    current_body = CURRENT_OUTLETS_SQL.split("WITH", 1)[1]
    cost = CLEAN_LINES_CTE + "," + current_body.replace(
        "\nSELECT outlet_id, restaurant_name, locality_id, city, cost_for_two, cuisines, "
        "veg_only, is_open\nFROM applied", "") + f"""
SELECT CASE WHEN a.cost_for_two IS NULL THEN 'unknown' WHEN a.cost_for_two < 300 THEN 'under_300'
            WHEN a.cost_for_two < 600 THEN '300_599' WHEN a.cost_for_two < 1000 THEN '600_999'
            ELSE '1000_plus' END AS cost_band,
       CAST(count(*) AS BIGINT) AS total_orders,
       CAST(sum(l.price_inr) AS DECIMAL(22,2)) AS total_revenue,
       {ratio_sql("sum(l.rating)", "count(l.rating)")} AS avg_rating
FROM clean_lines l JOIN applied a ON a.outlet_id = l.outlet_id GROUP BY 1"""
    tiers = CLEAN_LINES_CTE + """
SELECT g.city_tier, CAST(count(*) AS BIGINT) AS total_orders,
       CAST(sum(l.price_inr) AS DECIMAL(22,2)) AS total_revenue,
       CAST(count(DISTINCT l.outlet_id) AS BIGINT) AS outlet_count
FROM clean_lines l JOIN outlets o ON o.outlet_id = l.outlet_id
JOIN localities g ON g.locality_id = o.locality_id GROUP BY g.city_tier"""
    return {"outlet_name_mismatch": mismatch, "orphan_outlet_lines": orphans,
            "chain_vs_independent": chains, "outlet_cost_band_performance": cost,
            "city_tier_performance": tiers}


_REPORTS_SQL = _outlet_reports_sql()
OUTLET_NAME_MISMATCH_SQL = _REPORTS_SQL["outlet_name_mismatch"]
ORPHAN_OUTLET_LINES_SQL = _REPORTS_SQL["orphan_outlet_lines"]
CHAIN_VS_INDEPENDENT_SQL = _REPORTS_SQL["chain_vs_independent"]
OUTLET_COST_BAND_PERFORMANCE_SQL = _REPORTS_SQL["outlet_cost_band_performance"]
CITY_TIER_PERFORMANCE_SQL = _REPORTS_SQL["city_tier_performance"]



def _closure_sql() -> str:
    history = OUTLET_HISTORY_CTE.split("WITH", 1)[1]
    return CLEAN_LINES_CTE + "," + history + f""",
closes AS (
  SELECT e.outlet_id, e.change_id, e.changed_at AS closed_at, h.restaurant_name,
         year(e.changed_at AT TIME ZONE 'UTC') * 12 + month(e.changed_at AT TIME ZONE 'UTC') - 1
           AS close_t
  FROM events e JOIN history h ON h.outlet_id = e.outlet_id
   AND h.valid_from <= e.changed_at AND (h.valid_to IS NULL OR h.valid_to > e.changed_at)
  WHERE e.change_type = 'close'),
timed AS (SELECT *, year(order_date) * 12 + month(order_date) - 1 AS t FROM clean_lines)
SELECT c.outlet_id, c.change_id, c.closed_at, c.restaurant_name,
  CAST((SELECT count(*) FROM timed l WHERE l.outlet_id = c.outlet_id
        AND l.t BETWEEN c.close_t - {CLOSURE_WINDOW_MONTHS} AND c.close_t - 1) AS BIGINT)
    AS outlet_orders_before,
  CAST((SELECT count(*) FROM timed l WHERE l.outlet_id = c.outlet_id
        AND l.t BETWEEN c.close_t + 1 AND c.close_t + {CLOSURE_WINDOW_MONTHS}) AS BIGINT)
    AS outlet_orders_after,
  CAST((SELECT count(*) FROM timed l WHERE l.restaurant_name = c.restaurant_name
        AND l.outlet_id <> c.outlet_id
        AND l.t BETWEEN c.close_t - {CLOSURE_WINDOW_MONTHS} AND c.close_t - 1) AS BIGINT)
    AS sibling_orders_before,
  CAST((SELECT count(*) FROM timed l WHERE l.restaurant_name = c.restaurant_name
        AND l.outlet_id <> c.outlet_id
        AND l.t BETWEEN c.close_t + 1 AND c.close_t + {CLOSURE_WINDOW_MONTHS}) AS BIGINT)
    AS sibling_orders_after
FROM closes c"""


OUTLET_CLOSURE_IMPACT_SQL = _closure_sql()



def _tier_and_rename_sql() -> dict[str, str]:
    from thali.functions.exact import percent_sql, ratio_sql
    mix = CLEAN_LINES_CTE + f"""
SELECT city_tier, category, total_orders,
       {percent_sql("total_orders", "sum(total_orders) OVER (PARTITION BY city_tier)")}
         AS order_share_pct
FROM (SELECT g.city_tier, l.category, CAST(count(*) AS BIGINT) AS total_orders
      FROM clean_lines l JOIN outlets o ON o.outlet_id = l.outlet_id
      JOIN localities g ON g.locality_id = o.locality_id GROUP BY 1, 2)"""
    history = OUTLET_HISTORY_CTE.split("WITH", 1)[1]
    w = RENAME_WINDOW_MONTHS
    rename = CLEAN_LINES_CTE + "," + history + f""",
renames AS (
  SELECT e.outlet_id, e.change_id, e.changed_at AS renamed_at, h.restaurant_name AS old_name,
         trim(e.restaurant_name, ' ' || chr(9)) AS new_name,
         year(e.changed_at AT TIME ZONE 'UTC') * 12 + month(e.changed_at AT TIME ZONE 'UTC') - 1
           AS rename_t
  FROM events e JOIN history h ON h.outlet_id = e.outlet_id
   AND h.valid_from < e.changed_at AND (h.valid_to IS NULL OR h.valid_to >= e.changed_at)
  WHERE e.change_type = 'rename'),
timed AS (SELECT *, year(order_date) * 12 + month(order_date) - 1 AS t FROM clean_lines),
spans AS (
  SELECT r.*,
    (SELECT sum(rating) FROM timed l WHERE l.outlet_id = r.outlet_id
       AND l.t BETWEEN r.rename_t - {w} AND r.rename_t - 1) AS sum_before,
    (SELECT count(rating) FROM timed l WHERE l.outlet_id = r.outlet_id
       AND l.t BETWEEN r.rename_t - {w} AND r.rename_t - 1) AS rated_before,
    (SELECT sum(rating) FROM timed l WHERE l.outlet_id = r.outlet_id
       AND l.t BETWEEN r.rename_t + 1 AND r.rename_t + {w}) AS sum_after,
    (SELECT count(rating) FROM timed l WHERE l.outlet_id = r.outlet_id
       AND l.t BETWEEN r.rename_t + 1 AND r.rename_t + {w}) AS rated_after
  FROM renames r)
SELECT outlet_id, change_id, renamed_at, old_name, new_name,
       CAST(rated_before AS BIGINT) AS rated_before,
       {ratio_sql("sum_before", "rated_before")} AS avg_rating_before,
       CAST(rated_after AS BIGINT) AS rated_after,
       {ratio_sql("sum_after", "rated_after")} AS avg_rating_after
FROM spans"""
    return {"mix": mix, "rename": rename}


_TIER_RENAME_SQL = _tier_and_rename_sql()
CUISINE_MIX_BY_CITY_TIER_SQL = _TIER_RENAME_SQL["mix"]
OUTLET_RATING_AFTER_RENAME_SQL = _TIER_RENAME_SQL["rename"]

OUTLET_OPEN_DAYS_SQL = CLEAN_LINES_CTE + f"""
, history AS ({OUTLET_HISTORY_SQL}),
span AS (SELECT min(order_date) AS first_day, max(order_date) AS last_day FROM clean_lines),
open_dates AS (
  SELECT DISTINCT outlet_id, CAST(day AS DATE) AS day FROM (
    SELECT outlet_id, unnest(generate_series(CAST(valid_from AS DATE),
      least(last_day, CAST(valid_to - INTERVAL 1 MICROSECOND AS DATE)), INTERVAL 1 DAY)) AS day
    FROM history, span WHERE is_open)),
days AS (
  SELECT outlet_id, count(*) AS open_days, count(*) FILTER (day >= first_day) AS rated_days
  FROM open_dates, span GROUP BY 1),
orders AS (
  SELECT c.outlet_id, count(*) AS total_orders
  FROM clean_lines c JOIN open_dates o ON c.outlet_id = o.outlet_id AND c.order_date = o.day GROUP BY 1)
SELECT outlet_id, coalesce(open_days, 0) AS open_days, coalesce(total_orders, 0) AS total_orders,
       CAST(coalesce(total_orders, 0) AS DOUBLE) / nullif(rated_days, 0) AS orders_per_open_day
FROM outlets LEFT JOIN days USING (outlet_id) LEFT JOIN orders USING (outlet_id)"""

ENRICHED_ORDER_LINES_SQL = CLEAN_LINES_CTE + f"""
, history AS ({OUTLET_HISTORY_SQL}),
chosen AS (
  SELECT c.line_id, h.*, row_number() OVER (PARTITION BY c.line_id ORDER BY
           h.valid_from <= CAST(c.order_date AS TIMESTAMP) DESC,
           CASE WHEN h.valid_from <= CAST(c.order_date AS TIMESTAMP) THEN -epoch_us(h.valid_from)
                ELSE epoch_us(h.valid_from) END) AS place
  FROM clean_lines c JOIN history h USING (outlet_id))
SELECT {", ".join(f"c.{name}" for name in ENRICHED_LINE)}, h.restaurant_name AS outlet_name, h.cost_for_two,
       h.is_open, h.cuisines[1] AS main_cuisine, o.veg_only, l.city_tier
FROM clean_lines c LEFT JOIN chosen h ON c.line_id = h.line_id AND h.place = 1
LEFT JOIN outlets o ON o.outlet_id = c.outlet_id LEFT JOIN localities l ON l.locality_id = o.locality_id"""
