"""Optimal price tiers: one-dimensional k-means solved exactly.

Spark reduces the lines to a price histogram (one row per distinct price
with its line count); the optimal split of that sorted histogram into k
contiguous groups minimising within-group squared deviation is then found
by dynamic programming with divide-and-conquer over the monotone split
points, O(k m log m) for m distinct prices, each recursion level one numpy
pass.  The histogram, not the lines,
is the input, so its size follows the number of distinct prices.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thali.sources.schemas import PRICE

# The task-side functions below need only pandas and numpy; pickling this
# module by value lets executors run them even where thali is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BANDS = 5


def _segment_cost(s1, s2, w, i, j):
    """Squared deviation of histogram entries i..j (inclusive) from their mean."""
    n = w[j + 1] - w[i]
    total = s1[j + 1] - s1[i]
    return (s2[j + 1] - s2[i]) - total * total / n


def _layer(prev: np.ndarray, s1, s2, w, layer: int, m: int) -> tuple[np.ndarray, np.ndarray]:
    """One DP layer: best cost and split for every end index.

    Divide and conquer over the monotone split points, one whole level of
    the recursion at a time: every open segment contributes its middle end
    index and its candidate starts, all costs are computed in one vector
    pass, and each segment's first minimum is found with ``reduceat``.
    """
    cur = np.full(m, np.inf)
    arg = np.zeros(m, dtype=np.int64)
    lo, hi = np.array([layer]), np.array([m - 1])
    opt_lo, opt_hi = np.array([layer]), np.array([m - 1])
    while len(lo):
        mid = (lo + hi) // 2
        first = np.maximum(opt_lo, layer)
        last = np.minimum(mid, opt_hi)
        count = np.maximum(last - first + 1, 0)
        split = opt_lo.copy()
        filled = count > 0
        if filled.any():
            c = count[filled]
            offsets = np.cumsum(c) - c
            seg_mid = np.repeat(mid[filled], c)
            starts = np.repeat(first[filled], c) + (np.arange(c.sum()) - np.repeat(offsets, c))
            costs = prev[starts - 1] + _segment_cost(s1, s2, w, starts, seg_mid)
            best = np.minimum.reduceat(costs, offsets)
            at_best = np.where(costs == np.repeat(best, c), starts, np.iinfo(np.int64).max)
            best_start = np.minimum.reduceat(at_best, offsets)
            cur[mid[filled]] = best
            arg[mid[filled]] = best_start
            split[filled] = best_start
        left = lo <= mid - 1
        right = mid + 1 <= hi
        lo, hi, opt_lo, opt_hi = (
            np.concatenate([lo[left], mid[right] + 1]),
            np.concatenate([mid[left] - 1, hi[right]]),
            np.concatenate([opt_lo[left], split[right]]),
            np.concatenate([split[left], opt_hi[right]]))
    return cur, arg


def optimal_groups(prices: np.ndarray, counts: np.ndarray, k: int) -> list[int]:
    """Start indices of the k optimal contiguous groups of a sorted histogram."""
    m = len(prices)
    k = min(k, m)
    w = np.concatenate([[0.0], np.cumsum(counts, dtype=float)])
    s1 = np.concatenate([[0.0], np.cumsum(prices * counts)])
    s2 = np.concatenate([[0.0], np.cumsum(prices * prices * counts)])
    idx = np.arange(m)
    prev = _segment_cost(s1, s2, w, np.zeros(m, dtype=int), idx)
    back = []
    for layer in range(1, k):
        prev, arg = _layer(prev, s1, s2, w, layer, m)
        back.append(arg)
    starts = [0] * k
    end = m - 1
    for layer in range(k - 1, 0, -1):
        starts[layer] = int(back[layer - 1][end])
        end = starts[layer] - 1
    return starts


def _bands_of(histogram: pd.DataFrame) -> pd.DataFrame:
    histogram = histogram.sort_values("price")
    prices = histogram["price"].to_numpy(dtype=float)
    counts = histogram["n"].to_numpy(dtype=float)
    starts = optimal_groups(prices, counts, BANDS)
    bounds = starts + [len(prices)]
    rows = []
    for band, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        n = counts[a:b].sum()
        rows.append((band, histogram["price"].iloc[a], histogram["price"].iloc[b - 1], int(n),
                     float((prices[a:b] * counts[a:b]).sum() / n)))
    return pd.DataFrame(rows, columns=["band", "min_price", "max_price", "lines", "mean_price"])


def optimal_price_bands(lines: DataFrame, bands: int = BANDS) -> DataFrame:
    """Five contiguous price bands minimising squared deviation from band means."""
    histogram = lines.groupBy(F.col("price_inr").alias("price")).agg(
        F.count(F.lit(1)).alias("n"))

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty:
            return pd.DataFrame(columns=["band", "min_price", "max_price", "lines", "mean_price"])
        return _bands_of(pdf[["price", "n"]])

    schema = (f"band int, min_price {PRICE.simpleString()}, max_price {PRICE.simpleString()}, "
              "lines long, mean_price double")
    return histogram.groupBy(F.lit(0).alias("__all")).applyInPandas(
        solve, schema)
