"""Loading the star schema from raw dish-order exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thali.operators import star
from thali.plans.context import VALIDATED_LINES, clean_lines, write_versions
from thali.session import new_work_path
from thali.sources.schemas import CLEAN_COLUMNS
from thali.sources.star_store import STAR_TABLES, Star, read_star, write_table
from thali.sources.tables import read_table


class StarLoadError(RuntimeError):
    """Raised when dimension keys repeat or collide; the fact is not written."""


def check_dimensions(dims: dict[str, DataFrame]) -> None:
    """Fail when any dimension repeats a natural key or shares an id."""
    problems = reduce(DataFrame.unionByName, [
        star.dimension_problems(dims[d.name], d) for d in star.DIMENSIONS])
    bad = problems.where((F.col("duplicate_natural_keys") > 0) | (F.col("duplicate_ids") > 0))
    failures = bad.collect()
    if failures:
        raise StarLoadError(f"dimension key problems: {[r.asDict() for r in failures]}")


def check_fact(fact: DataFrame, dims: dict[str, DataFrame]) -> None:
    """Fail when a fact row names an id that a dimension lacks.

    Ids are made distinct before they meet a dimension.
    """
    missing = reduce(DataFrame.unionByName, [
        fact.select(F.col(d.id_column).alias("id")).distinct()
        .join(dims[d.name].select(F.col(d.id_column).alias("id")), "id", "left_anti")
        .agg(F.count(F.lit(1)).alias("ids")).select(F.lit(d.name).alias("dimension"), "ids")
        for d in star.DIMENSIONS])
    failures = missing.where("ids > 0").collect()
    if failures:
        raise StarLoadError(f"fact rows without a dimension row: {[r.asDict() for r in failures]}")


def write_star(lines: DataFrame, target: str) -> None:
    """Write the five dimensions, check them, then write and check the fact below ``target``.

    The checks read the stored tables, so each is built once.
    """
    spark = lines.sparkSession
    for name, build in star.DIMENSION_BUILDERS.items():
        write_table(build(lines), f"{target}/{name}")
    dims = {name: spark.read.parquet(f"{target}/{name}") for name in star.DIMENSION_BUILDERS}
    check_dimensions(dims)
    write_table(star.build_fact_orders(lines), f"{target}/fact_orders", ("year",))
    check_fact(spark.read.parquet(f"{target}/fact_orders"), dims)


def load_star(spark: SparkSession, raw: DataFrame, target: str) -> Star:
    """Run the whole load: resolve, validate and quarantine lines, then write the star.

    The validated lines (clean and rejected, split by ``is_valid``) are
    written first, below ``target``/validated_lines; the star is built from
    that stored table, so a lost executor never repeats the cleaning
    shuffle.  The six tables are registered as temporary views.  ``target``
    must be new: a load never replaces an earlier star.
    """
    target = target.rstrip("/")
    write_versions(raw, f"{target}/validated_lines")
    stored = spark.read.schema(VALIDATED_LINES).parquet(f"{target}/validated_lines")
    write_star(stored.where(F.col("is_valid")).select(*CLEAN_COLUMNS), target)
    loaded = read_star(spark, target)
    loaded.register()
    return loaded


def table_counts(loaded: Star) -> DataFrame:
    """Row count of every stored table."""
    return reduce(DataFrame.unionByName, [
        loaded[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        for name in STAR_TABLES])


def build_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the star from ``source_dir`` into a new folder; return table sizes."""
    target = new_work_path(spark, "star")
    loaded = load_star(spark, read_table(spark, source_dir, "dish_orders"), target)
    return table_counts(loaded)


def build_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar dimension of the clean lines."""
    return star.build_dim_date(clean_lines(spark, source_dir))


def build_dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location dimension of the clean lines."""
    return star.build_dim_location(clean_lines(spark, source_dir))


def build_dim_restaurant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restaurant dimension of the clean lines."""
    return star.build_dim_restaurant(clean_lines(spark, source_dir))


def build_dim_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cuisine dimension of the clean lines."""
    return star.build_dim_category(clean_lines(spark, source_dir))


def build_dim_dish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dish dimension of the clean lines."""
    return star.build_dim_dish(clean_lines(spark, source_dir))


def build_fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order fact of the clean lines."""
    return star.build_fact_orders(clean_lines(spark, source_dir))
