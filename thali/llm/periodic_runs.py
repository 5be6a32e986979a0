"""Finding stretches of a text that repeat the same words over and over.

A run is a stretch of words with period ``q`` (words ``q`` apart are equal) that
can't be extended.  The suffixes of a text are sorted, and the intervals of
suffixes with a common beginning are joined from the longest beginning to the
shortest.  Two positions of an interval whose words to the left differ, and
whose common beginning ends where the interval says, are a maximal pair.  If
they lie close enough together for the length they share, the words from the
first position to the end of what the second shares are a run as they stand.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_REPEATS = 4


def _sorted_suffixes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each suffix in sorted order, and how many words it shares with the one before.

    Ranks of stretches of 1, 2, 4, ... words are kept, so shared lengths are put
    together from the largest power of two down.
    """
    n, rank, ranks = len(ids), np.unique(ids, return_inverse=True)[1], []
    while True:
        ranks.append(np.append(rank, -1).astype(np.int32))
        if rank.max() == n - 1:
            break
        after = np.zeros(n, np.int64)
        width = 1 << len(ranks) - 1
        after[:n - width] = rank[width:] + 1
        rank = np.unique(rank * (n + 1) + after, return_inverse=True)[1]
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    shared = np.zeros(n, np.int64)
    one, other = order[:-1], order[1:]
    for power in range(len(ranks) - 1, -1, -1):
        at = shared[1:]
        at += (ranks[power][np.minimum(one + at, n)] == ranks[power][np.minimum(other + at, n)]) << power
    return order, shared


def _repeats_any(ids: np.ndarray, size: int) -> bool:
    """Whether some stretch of ``size`` words may occur twice; never wrongly false."""
    mixed = np.zeros(len(ids) - size + 1, np.uint64)
    for k in range(size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + ids[k:len(ids) - size + 1 + k].astype(np.uint64)
    mixed.sort()
    return bool((mixed[1:] == mixed[:-1]).any())


def runs(ids: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """(start, period, length) of the runs among ``ids`` (a number for each word), in order.

    Reported are runs of at least ``min_words`` words and ``min_repeats`` (two or
    more) times their smallest period.  Each interval holds its positions in text
    order; a position's class is the word to its left.  A run's first position
    and the next occurrence in its interval differ in class, and nothing lies
    between them, so joining two intervals only looks at neighbours.
    """
    # the least two positions of a run have in common, whatever its period
    least = min(max(min_words - q, (min_repeats - 1) * q) for q in range(1, max(min_words, 2)))
    if len(ids) < max(min_words, least + 1) or not _repeats_any(ids, least):
        return []
    order, shared = _sorted_suffixes(ids)
    left = [-1, *ids[:-1].tolist()]
    found: dict[tuple[int, int], int] = {}

    def pair(first: int, second: int, common: int) -> None:
        period = second - first
        if left[first] != left[second] and common >= max((min_repeats - 1) * period, min_words - period):
            place = first, common + period  # a multiple of the period gives the same stretch
            found[place] = min(period, found.get(place, period))

    def join(one: list[int], other: list[int], common: int) -> list[int]:
        few, many = sorted((one, other), key=len)
        for position in few:
            k = bisect_left(many, position)
            if k:
                pair(many[k - 1], position, common)
            if k < len(many):
                pair(position, many[k], common)
        for position in few:
            insort(many, position)
        return many

    # open intervals, each with the length it shares with the one below it
    kept = (shared >= least) | np.append(shared[1:] >= least, False)
    open_: list[tuple[int, list[int]]] = []
    for position, common in zip(order[kept].tolist(), shared[kept].tolist()):
        while open_ and open_[-1][0] >= max(common, least):
            depth, top = open_.pop()
            below, rest = open_.pop()
            open_.append((below, join(rest, top, depth)))
        if common < least:
            open_.clear()
        open_.append((common if common >= least else 0, [position]))
    while len(open_) > 1:
        depth, top = open_.pop()
        below, rest = open_.pop()
        open_.append((below, join(rest, top, depth)))
    return sorted((start, period, length) for (start, length), period in found.items())


def collapse(text: bytes, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> tuple[list, bytes]:
    """The runs of ``text`` and its words, joined by spaces, with one period left of each run."""
    words = text.split()
    ids = np.fromiter(map({}.setdefault, words, range(len(words))), np.int64, len(words))
    found = runs(ids, min_words, min_repeats)
    if found:
        keep = np.ones(len(words), bool)
        for start, period, length in found:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return found, b" ".join(words)


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """(doc, text, runs) for every row of ``docs``: its columns, its text with each run cut to one period, its runs.

    ``runs`` is an array of (start, length, period) in words, by start and period.
    Words are separated by ASCII white space and joined by single spaces.  Null
    and blank texts become empty and have no runs.  Each text is worked on alone,
    so rows that repeat are treated alike.
    """
    @F.pandas_udf("text binary, start array<long>, length array<long>, period array<long>")
    def work(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found, rest = collapse(text, min_words, min_repeats)
            rows.append((rest, [r[0] for r in found], [r[2] for r in found], [r[1] for r in found]))
        return pd.DataFrame(rows, columns=["text", "start", "length", "period"])

    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    return (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), work(text).alias("done"))
            .select("doc", F.col("done.text").cast("string").alias("text"), F.arrays_zip(
                F.col("done.start").alias("start"), F.col("done.length").alias("length"),
                F.col("done.period").alias("period")).alias("runs")))
