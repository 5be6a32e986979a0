"""Landing job for raw dish-order exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thali.session import new_work_path
from thali.sources.landing import land_exports
from thali.sources.tables import read_table


def ingest_dish_orders(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Land every row of every listed export file.

    Files that an earlier run landed in ``target`` are skipped; without it the
    table is a new one.
    """
    root = target or new_work_path(spark, "landing")
    return land_exports(spark, read_table(spark, source_dir, "dish_orders"),
                        read_table(spark, source_dir, "load_batches"),
                        f"{root}/dish_orders", f"{root}/rejected_rows")
