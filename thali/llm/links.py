"""Turning pairwise links into groups, without gathering them anywhere."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Forest:
    """Groups of the rows of one task; keeps only the links that join groups.

    A dense group of ``m`` rows has up to ``m * m`` links but needs ``m - 1``
    of them, so what leaves a task never exceeds its number of rows.
    """

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def roots(self, rows: np.ndarray) -> np.ndarray:
        top = self.parent[rows]
        while True:
            above = self.parent[top]
            if np.array_equal(above, top):
                self.parent[rows] = top
                return top
            top = above

    def join(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Add links; returns those that joined two groups."""
        kept_left, kept_right = [], []
        while len(left):
            a, b = self.roots(left), self.roots(right)
            apart = a != b
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            low, high = np.minimum(a, b), np.maximum(a, b)
            root, first = np.unique(high, return_index=True)
            self.parent[root] = low[first]
            kept_left.append(left[first])
            kept_right.append(right[first])
        none = np.empty(0, np.int64)
        return (np.concatenate([none, *kept_left]).astype(np.int64),
                np.concatenate([none, *kept_right]).astype(np.int64))


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (src, dst: long) as (node, component).

    ``component`` is the smallest node reachable.  Every node points to a
    parent that is never larger; in each round nodes and their parents adopt
    the smallest grandparent among their neighbours, which halves the depth of
    long chains.  Rounds are few (about the logarithm of the longest chain),
    each is a handful of joins, and each state is checkpointed.  Joins read
    checkpointed rows on their many-row side, so adaptive execution can split
    a node with very many links.  Loops, repeated links and nulls are ignored.
    """
    links = (edges.where(F.col("src") != F.col("dst"))
             .select(F.explode(F.array(F.struct("src", "dst"),
                                       F.struct(F.col("dst").alias("src"),
                                                F.col("src").alias("dst")))).alias("e"))
             .select("e.src", "e.dst").distinct().checkpoint())
    state = (links.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("parent"))
             .select("node", F.least("node", "parent").alias("parent")).checkpoint())
    weight = _weight(state)
    while weight is not None:
        above = state.select(F.col("node").alias("parent"), F.col("parent").alias("grand"))
        grand = state.join(above, "parent").select("node", "parent", "grand").checkpoint()
        offers = (links.join(grand.select(F.col("node").alias("dst"), "grand"), "dst")
                  .groupBy(F.col("src").alias("node")).agg(F.min("grand").alias("offer")))
        best = F.least("grand", "offer")
        state = (grand.join(offers, "node")
                 .select(F.explode(F.array(F.struct("node", best.alias("parent")),
                                           F.struct(F.col("parent").alias("node"),
                                                    best.alias("parent")))).alias("s"))
                 .groupBy("s.node").agg(F.min("s.parent").alias("parent")).checkpoint())
        last, weight = weight, _weight(state)
        if weight == last:
            break
    return state.select("node", F.col("parent").alias("component"))


def _weight(state: DataFrame):
    """Sum of all parents: they only ever fall, so an equal sum is an equal state."""
    return state.agg(F.sum(F.col("parent").cast("decimal(38,0)"))).first()[0]
