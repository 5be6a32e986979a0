"""Star schema over clean dish lines: five dimensions and the order fact.

Every dimension id is a hash of its natural key (see
``thali.functions.keys``), and the fact computes the same hashes row by row.
The fact therefore needs no join to any dimension, and incremental loads
can append dimension rows without renumbering anything.  The one way a fact
row could miss its dimension row is two natural keys sharing a hash, which
``dimension_problems`` detects before anything is written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.functions.calendar import calendar_columns, date_id
from thali.functions.keys import surrogate_key


@dataclass(frozen=True)
class Dimension:
    """A dimension table: its name, id column and natural key."""

    name: str
    id_column: str
    natural_key: tuple[str, ...]


DIMENSIONS = (
    Dimension("dim_date", "date_id", ("order_date",)),
    Dimension("dim_location", "location_id", ("state", "city", "location")),
    Dimension("dim_restaurant", "restaurant_id", ("restaurant_name",)),
    Dimension("dim_category", "category_id", ("category",)),
    Dimension("dim_dish", "dish_id", ("dish_name",)),
)
DIMENSION_BY_NAME = {d.name: d for d in DIMENSIONS}

FACT_COLUMNS = ("line_id", "date_id", "location_id", "restaurant_id", "category_id",
                "dish_id", "price_inr", "rating", "rating_count", "year")


def _id_expr(dim: Dimension):
    if dim.name == "dim_date":
        return date_id("order_date")
    return surrogate_key(*dim.natural_key)


def build_dim_date(lines: DataFrame) -> DataFrame:
    """One row per order date with its calendar attributes."""
    return lines.select("order_date").distinct().select(*calendar_columns("order_date"))


def _build_keyed(lines: DataFrame, dim: Dimension) -> DataFrame:
    distinct = lines.select(*dim.natural_key).distinct()
    return distinct.select(_id_expr(dim).alias(dim.id_column), *dim.natural_key)


def build_dim_location(lines: DataFrame) -> DataFrame:
    """One row per (state, city, location)."""
    return _build_keyed(lines, DIMENSION_BY_NAME["dim_location"])


def build_dim_restaurant(lines: DataFrame) -> DataFrame:
    """One row per restaurant name; outlets sharing a name share a row."""
    return _build_keyed(lines, DIMENSION_BY_NAME["dim_restaurant"])


def build_dim_category(lines: DataFrame) -> DataFrame:
    """One row per cuisine."""
    return _build_keyed(lines, DIMENSION_BY_NAME["dim_category"])


def build_dim_dish(lines: DataFrame) -> DataFrame:
    """One row per dish name."""
    return _build_keyed(lines, DIMENSION_BY_NAME["dim_dish"])


DIMENSION_BUILDERS = {
    "dim_date": build_dim_date,
    "dim_location": build_dim_location,
    "dim_restaurant": build_dim_restaurant,
    "dim_category": build_dim_category,
    "dim_dish": build_dim_dish,
}


def build_fact_orders(lines: DataFrame) -> DataFrame:
    """One row per clean line with five dimension ids and the measures."""
    return lines.select(
        "line_id",
        *[_id_expr(d).alias(d.id_column) for d in DIMENSIONS],
        "price_inr", "rating", "rating_count",
        F.year("order_date").cast("int").alias("year"))


def dimension_problems(dim_df: DataFrame, dim: Dimension) -> DataFrame:
    """Counts of repeated natural keys and of ids shared by several keys."""
    by_key = dim_df.groupBy(*dim.natural_key).agg(F.count(F.lit(1)).alias("n"))
    repeated_keys = by_key.where(F.col("n") > 1).select(F.sum("n").alias("v"))
    by_id = dim_df.groupBy(dim.id_column).agg(F.count(F.lit(1)).alias("n"))
    shared_ids = by_id.where(F.col("n") > 1).select(F.sum("n").alias("v"))
    return repeated_keys.select(
        F.lit(dim.name).alias("dimension"),
        F.coalesce(F.col("v"), F.lit(0)).cast("long").alias("duplicate_natural_keys"),
        F.coalesce(shared_ids.select("v").scalar(), F.lit(0)).cast("long").alias("duplicate_ids"))


def star_view(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Join the fact back to its dimensions: the clean lines' dates and labels."""
    joined = fact
    for dim in DIMENSIONS:
        joined = joined.join(dims[dim.name].select(dim.id_column, *dim.natural_key),
                             dim.id_column)
    return joined


# Reference SQL for the load's table sizes: distinct natural keys and clean lines.

def _build_star_sql() -> str:
    from thali.operators.cleaning import CLEAN_LINES_CTE
    parts = [
        "SELECT 'dim_date' AS table_name, count(DISTINCT order_date) AS row_count FROM clean_lines",
        "SELECT 'dim_location', count(*) FROM (SELECT DISTINCT state, city, location FROM clean_lines)",
        "SELECT 'dim_restaurant', count(DISTINCT restaurant_name) FROM clean_lines",
        "SELECT 'dim_category', count(DISTINCT category) FROM clean_lines",
        "SELECT 'dim_dish', count(DISTINCT dish_name) FROM clean_lines",
        "SELECT 'fact_orders', count(*) FROM clean_lines",
    ]
    return (CLEAN_LINES_CTE + "SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM (\n"
            + "\nUNION ALL ".join(parts) + ")")


BUILD_STAR_SQL = _build_star_sql()


def star_lines(fact: DataFrame, dims: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    """Clean-line columns rebuilt from the star, joining only the dimensions needed.

    Spark does not drop an unused inner join on its own, so a report that
    needs only measures reads the fact alone, and one that needs the city
    joins only ``dim_location``.  Any operator over clean lines then runs
    over the stored star, e.g. ``kpi_summary(star_lines(fact, dims,
    ["price_inr", "rating"]))``.
    """
    out = fact
    for dim in DIMENSIONS:
        wanted = [c for c in dim.natural_key if c in columns]
        if wanted:
            out = out.join(dims[dim.name].select(dim.id_column, *dim.natural_key),
                           dim.id_column)
    return out.select(*columns)
