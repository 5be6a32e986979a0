"""Running totals along descending values (Pareto curves)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUNNING = "__running_total"
TIES = "__tie_total"
GRAND = "__grand_total"


def descending_running_total(df: DataFrame, value: str,
                             buckets: int | None = None) -> DataFrame:
    """Add exact decimal sums along ``value`` from the highest down.

    Adds three columns: ``__running_total`` (sum of values >= this row's),
    ``__tie_total`` (sum over rows with exactly this value) and
    ``__grand_total`` (sum over all rows).

    A single ordered window over every row would run in one task, so the rows
    are split into value ranges instead, by default as many as the session's
    shuffle partitions.  Each range computes its running sum in parallel and
    adds the totals of the ranges above it.  Equal values always land in one
    range.  The split rows are checkpointed, which fixes their range and
    spares computing them again for the totals.
    """
    v = F.col(value)
    ranges = (buckets, v.desc()) if buckets else (v.desc(),)
    placed = df.repartitionByRange(*ranges).withColumn("__bucket", F.spark_partition_id()).checkpoint()
    per_bucket = placed.groupBy("__bucket").agg(F.sum(value).alias("__bucket_total"))
    ahead = per_bucket.select(
        "__bucket",
        F.coalesce(F.sum("__bucket_total").over(
            Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("__ahead"),
        F.sum("__bucket_total").over(Window.partitionBy()).alias(GRAND))
    within = Window.partitionBy("__bucket").orderBy(v.desc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranged = (placed
              .withColumn("__within", F.sum(value).over(within))
              .withColumn(TIES, F.sum(value).over(Window.partitionBy("__bucket", value))))
    # broadcast: one row per value range, at most one per shuffle partition
    joined = ranged.join(F.broadcast(ahead), "__bucket")
    return joined.withColumn(RUNNING, F.col("__ahead") + F.col("__within")).drop(
        "__bucket", "__within", "__ahead")


def share_percent(part: str, whole: str) -> F.Column:
    """100 x part / whole in double precision."""
    return (F.col(part).cast(T.DoubleType()) * F.lit(100.0)
            / F.col(whole).cast(T.DoubleType()))


def descending_cumulative_share(df: DataFrame, value: str, out: str,
                                buckets: int | None = None) -> DataFrame:
    """Add ``out``: 100 x (sum of values >= this row's) / total; ties share it."""
    totals = descending_running_total(df, value, buckets)
    return totals.withColumn(out, share_percent(RUNNING, GRAND)).drop(RUNNING, TIES, GRAND)


def rows_below(df: DataFrame, value: str) -> DataFrame:
    """Each distinct ``value`` with the number of rows of a smaller one (``below``) and of all (``rows``).

    Rows are counted per value first; the values are then split into ranges
    that count in parallel and add the rows of the ranges before them.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("__n"))
    placed = counts.repartitionByRange(F.col(value)).withColumn("__bucket", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    ahead = placed.groupBy("__bucket").agg(F.sum("__n").alias("__total")).select(
        "__bucket", F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__ahead"),
        F.sum("__total").over(Window.partitionBy()).alias("rows"))
    within = Window.partitionBy("__bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    # broadcast: one row per value range, at most one per shuffle partition
    return placed.withColumn("__within", F.coalesce(F.sum("__n").over(within), F.lit(0))).join(
        F.broadcast(ahead), "__bucket").select(value, (F.col("__ahead") + F.col("__within")).alias("below"), "rows")
