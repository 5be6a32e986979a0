"""Top-k selections with a rank column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k.

    ``orderBy().limit()`` plans as a distributed take-ordered: each task
    keeps its own k best rows and only those meet in the final merge.  The
    rank window then runs over at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], k: int,
                    order: list[Column]) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with ``rank``.

    The filter on ``row_number`` lets Spark apply a per-partition group limit
    before the shuffle, so a large group sends at most k rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k)
