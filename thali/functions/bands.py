"""Fixed price bands."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from thali.sources.schemas import PRICE

# Price band edges in rupees; bands are [lower, upper), band 0 is open below.
PRICE_BAND_EDGES = (100, 200, 300, 500, 1000)


def band_index(value: Column | str, edges=PRICE_BAND_EDGES) -> Column:
    """Number of edges at or below the value: the half-open band it is in."""
    col = F.col(value) if isinstance(value, str) else value
    total = F.lit(0)
    for edge in edges:
        total = total + F.when(col >= F.lit(Decimal(edge)), 1).otherwise(0)
    return total.cast("int")


def band_bounds(band: Column | str, edges=PRICE_BAND_EDGES) -> tuple[Column, Column]:
    """Lower and upper bound of a band; null at each open end."""
    col = F.col(band) if isinstance(band, str) else band
    bounds = F.array(*[F.lit(Decimal(e)).cast(PRICE) for e in edges])
    lower = F.when(col > 0, F.element_at(bounds, col))
    upper = F.when(col < len(edges), F.element_at(bounds, col + 1))
    return lower.cast(PRICE), upper.cast(PRICE)
