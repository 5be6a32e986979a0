"""Streaming jobs over the export files of a source folder.

Each job streams the folder's files to the end (an available-now trigger),
and returns the table the stream maintains.  Its checkpoint and tables lie in
``target``; a later call with the same folder reads only files that are new.
Without one they go to a new folder below the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thali.operators.outlets import current_outlets
from thali.session import new_work_path
from thali.sources.schemas import OUTLET_CHANGES
from thali.sources.tables import read_table
from thali.streaming import basket_totals, lines, outlets, sessions


def stream_ingest_dedup(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Current clean lines kept by streaming the dish-order exports."""
    store = lines.stream_lines(spark, source_dir, "dish_orders.parquet",
                               target or new_work_path(spark, "stream-lines"), with_daily=False)
    return lines.current_lines(store)


def stream_daily_kpis(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Daily orders and revenue kept by streaming the dish-order exports."""
    store = lines.stream_lines(spark, source_dir, "dish_orders.parquet",
                               target or new_work_path(spark, "stream-daily"), with_daily=True)
    return lines.daily_kpis(store)


def stream_arrival_windows(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Hourly export traffic from streaming the dish-order exports."""
    store = lines.stream_arrivals(spark, source_dir, "dish_orders.parquet",
                                  target or new_work_path(spark, "stream-arrivals"))
    return lines.arrival_windows(store)


def stream_outlet_changes(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Current outlet table kept by streaming the outlet change events."""
    listing = read_table(spark, source_dir, "outlets")
    store = outlets.stream_outlet_changes(spark, listing, source_dir, "outlet_changes.parquet",
                                          target or new_work_path(spark, "stream-outlets"))
    schema = current_outlets(listing, spark.createDataFrame([], OUTLET_CHANGES)).schema
    return outlets.current_table(store, schema)


def stream_ordering_sessions(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Sittings of each customer, kept by streaming the baskets."""
    return sessions.all_sessions(sessions.stream_sessions(
        spark, source_dir, "baskets.parquet", target or new_work_path(spark, "stream-sessions")))


def stream_basket_totals(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Value of each basket, kept by streaming baskets, their links and dish lines."""
    files = {table: (source_dir, f"{table}.parquet") for table in basket_totals.TABLES}
    return basket_totals.basket_totals(basket_totals.stream_basket_totals(
        spark, files, target or new_work_path(spark, "stream-baskets")))
