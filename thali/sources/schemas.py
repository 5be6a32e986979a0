"""Declared schemas of the raw tables, the clean lines and the star.

Reading with an explicit schema avoids inference passes over large inputs
and fails fast when an export drifts from its declared layout.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(12, 2)
RATING = T.DecimalType(2, 1)
REVENUE = T.DecimalType(22, 2)
AVERAGE = T.DecimalType(10, 2)
PERCENT = T.DecimalType(5, 2)

DISH_ORDERS = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("state", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("restaurant_name", T.StringType()),
    T.StructField("outlet_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("dish_name", T.StringType()),
    T.StructField("price_inr", PRICE),
    T.StructField("rating", RATING),
    T.StructField("rating_count", T.IntegerType()),
])

LOAD_BATCHES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("source_system", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("declared_rows", T.LongType()),
    T.StructField("schema_version", T.IntegerType()),
])

OUTLETS = T.StructType([
    T.StructField("outlet_id", T.LongType()),
    T.StructField("restaurant_name", T.StringType()),
    T.StructField("locality_id", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("cuisines", T.ArrayType(T.StringType())),
    T.StructField("cost_for_two", T.IntegerType()),
    T.StructField("veg_only", T.BooleanType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("updated_at", T.TimestampType()),
])

OUTLET_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("outlet_id", T.LongType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("change_type", T.StringType()),
    T.StructField("restaurant_name", T.StringType()),
    T.StructField("cost_for_two", T.IntegerType()),
    T.StructField("cuisines", T.ArrayType(T.StringType())),
    T.StructField("is_open", T.BooleanType()),
])

LOCALITIES = T.StructType([
    T.StructField("locality_id", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("pincode", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("city_tier", T.IntegerType()),
])

BASKETS = T.StructType([
    T.StructField("basket_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("locality_id", T.LongType()),
    T.StructField("placed_at", T.TimestampType()),
    T.StructField("delivered_at", T.TimestampType()),
])

BASKET_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("basket_id", T.LongType()),
])

RAW_TABLES = {
    "dish_orders": DISH_ORDERS,
    "load_batches": LOAD_BATCHES,
    "outlets": OUTLETS,
    "outlet_changes": OUTLET_CHANGES,
    "localities": LOCALITIES,
    "baskets": BASKETS,
    "basket_lines": BASKET_LINES,
}

# Text columns that name a place, an outlet, a cuisine or a dish.
LABEL_COLUMNS = ("state", "city", "location", "restaurant_name", "category", "dish_name")

CLEAN_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("state", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("restaurant_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("dish_name", T.StringType()),
    T.StructField("outlet_id", T.LongType()),
    T.StructField("price_inr", PRICE),
    T.StructField("rating", RATING),
    T.StructField("rating_count", T.IntegerType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
])
CLEAN_COLUMNS = tuple(f.name for f in CLEAN_LINES.fields)

FACT_ORDERS = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("date_id", T.IntegerType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("restaurant_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("dish_id", T.LongType()),
    T.StructField("price_inr", PRICE),
    T.StructField("rating", RATING),
    T.StructField("rating_count", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
])
