"""Taking faulty export files back out of a loaded star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thali.operators import star
from thali.operators.cleaning import batch_reconciliation, clean_versions, latest_versions
from thali.plans.star import check_dimensions, check_fact, load_star
from thali.session import new_work_path
from thali.sources.star_store import Star, write_table
from thali.sources.tables import read_table


def withdraw_files(loaded: Star, raw: DataFrame, files: DataFrame, target: str) -> DataFrame:
    """Write the star at ``target`` as if the files in ``files`` (batch_id) had never come.

    Lines whose current version came in one of them fall back to their latest
    version in the other files, or leave the fact.  Only those lines are
    cleaned again.  Returns one row for each: line_id, in_star, batch_id.
    """
    spark = raw.sparkSession
    files.select("batch_id").distinct().write.parquet(f"{target}/withdrawn_files")
    files = spark.read.parquet(f"{target}/withdrawn_files")
    versions = raw.select("line_id", "ingested_at", "batch_id").join(
        files.withColumn("withdrawn", F.lit(True)), "batch_id", "left").repartition("line_id")
    affected = versions.groupBy("line_id").agg(
        F.max(F.struct("ingested_at", "batch_id", "withdrawn"))["withdrawn"].alias("withdrawn"),
        (F.count_if(F.col("withdrawn").isNull()) > 0).alias("has_other")).where("withdrawn").select("line_id", "has_other")
    affected.write.parquet(f"{target}/withdrawn_lines")
    affected = spark.read.parquet(f"{target}/withdrawn_lines")
    lines = affected.select("line_id")
    # few lines have a version in other files; stored apart, they needn't have all export rows moved to meet them
    affected.where("has_other").select("line_id").write.parquet(f"{target}/returning_lines")
    returning = spark.read.parquet(f"{target}/returning_lines")

    others = raw.join(files, "batch_id", "left_anti").join(returning, "line_id", "left_semi")
    clean_versions(latest_versions(others)).write.parquet(f"{target}/restored_lines")
    restored = spark.read.parquet(f"{target}/restored_lines")

    fact = loaded["fact_orders"].join(lines, "line_id", "left_anti").select(*star.FACT_COLUMNS)
    write_table(fact.unionByName(star.build_fact_orders(restored)), f"{target}/fact_orders", ("year",))
    fact = spark.read.parquet(f"{target}/fact_orders")
    dims = {}
    for dim in star.DIMENSIONS:
        rows = loaded[dim.name].unionByName(star.DIMENSION_BUILDERS[dim.name](restored)).distinct()
        used = fact.select(dim.id_column).distinct()
        write_table(rows.join(used, dim.id_column, "left_semi"), f"{target}/{dim.name}")
        dims[dim.name] = spark.read.parquet(f"{target}/{dim.name}")
    check_dimensions(dims)
    check_fact(fact, dims)
    return lines.join(restored.select("line_id", "batch_id", F.lit(True).alias("found")), "line_id", "left").select(
        "line_id", F.coalesce("found", F.lit(False)).alias("in_star"), "batch_id")


def withdraw_mismatched_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take files whose row count contradicts the declared one out of the star."""
    raw = read_table(spark, source_dir, "dish_orders")
    root = new_work_path(spark, "withdrawal")
    loaded = load_star(spark, raw, f"{root}/loaded")
    files = batch_reconciliation(read_table(spark, source_dir, "load_batches"), raw).where(
        "status = 'mismatch'").select("batch_id")
    return withdraw_files(loaded, raw, files, f"{root}/corrected")
