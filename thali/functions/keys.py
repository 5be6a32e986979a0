"""Surrogate keys of dimension rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NON_NEGATIVE = 0x7FFFFFFFFFFFFFFF


def surrogate_key(*natural_key: str) -> Column:
    """A 63-bit hash of the natural key.

    The id depends on the key alone: it needs no global sort or counter, the
    fact can compute it row by row without joining the dimension, runs over
    the same input give the same ids, and rows appended later never shift
    existing ids.  Loads check that no two keys share an id.
    """
    return F.xxhash64(*natural_key).bitwiseAND(F.lit(_NON_NEGATIVE))
