"""Stored star tables: writing, reading back and registering for SQL."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from thali.sources.schemas import FACT_ORDERS
from thali.sources.snapshots import SnapshotStore

STAR_TABLES = ("dim_date", "dim_location", "dim_restaurant", "dim_category", "dim_dish",
               "fact_orders")


@dataclass
class Star:
    """The six star tables as DataFrames."""

    tables: dict[str, DataFrame]

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def register(self, prefix: str = "") -> None:
        """Expose every table to SQL as a temporary view."""
        for name, df in self.tables.items():
            df.createOrReplaceTempView(prefix + name)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write one table as Parquet to a new folder.

    Rows are written where they are: for partitions with few values, such as
    years, a file for each task and value costs less than moving all rows.
    """
    df.write.partitionBy(*partition_by).parquet(path)


def read_star(spark: SparkSession, path: str) -> Star:
    """Open the six star tables below ``path``, however the star is kept.

    A star written by one load has a folder for each table.  One that grows
    with every run of export files also holds replaced rows; of that, the
    tables of its newest committed version are opened.
    """
    root = path.rstrip("/")
    store = SnapshotStore(spark, root)
    snap = store.latest()
    if snap.version:
        fact = store.read(snap, "fact_orders", FACT_ORDERS)
        return Star({name: fact if name == "fact_orders" else spark.read.parquet(*snap.parts[name].values())
                     for name in STAR_TABLES})
    return Star({name: spark.read.parquet(f"{root}/{name}") for name in STAR_TABLES})
