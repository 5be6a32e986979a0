"""Exact decimal ratios rounded half up once.

``avg`` followed by a cast rounds twice: Spark first divides to six decimal
places and then rounds that to two, so a mean of 0.004999 becomes 0.01.  The
ratio here is computed with integral division on exact decimals instead:
for n >= 0 and d > 0, round(n / d, 2) = ((200 n + d) div 2d) / 100.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_half_up(numerator: Column | str, denominator: Column | str,
                  precision: int = 10, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half up (away from zero) to ``scale``.

    The sign is kept and the magnitude rounded, so -2.345 becomes -2.35.
    Null when the denominator is zero or null.
    """
    n, d = _col(numerator), _col(denominator)
    factor = F.lit(2 * 10 ** scale)
    steps = F.call_function(
        "div", F.abs(n) * factor + F.abs(d), F.abs(d) * F.lit(2))
    unit = F.lit(Decimal(1).scaleb(-scale))
    magnitude = steps.cast(T.DecimalType(38, 0)) * unit
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    return F.when(d != 0, signed.cast(T.DecimalType(precision, scale)))


def mean_half_up(total: Column | str, count: Column | str) -> Column:
    """A mean as decimal(10,2), rounded half up; null over no values."""
    return ratio_half_up(total, count, 10, 2)


def percent_half_up(part: Column | str, whole: Column | str,
                    precision: int = 5) -> Column:
    """``100 * part / whole`` rounded half up to two places."""
    return ratio_half_up(_col(part) * F.lit(100), whole, precision, 2)


def ratio_sql(numerator: str, denominator: str, precision: int = 10) -> str:
    """The same half-up ratio as standard SQL text, for reference queries.

    Both operands are scaled by 100 to exact integers (they carry at most
    two decimal places) before the integral division.
    """
    n, d = f"({numerator})", f"({denominator})"
    big_n = f"CAST(abs{n} * 100 AS HUGEINT)"
    big_d = f"CAST(abs{d} * 100 AS HUGEINT)"
    sign = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END)"
    steps = f"((200 * {big_n} + {big_d}) // (2 * {big_d}))"
    return (f"(CASE WHEN {d} <> 0 THEN CAST(CAST({sign} * {steps} AS DECIMAL(38,0)) * 0.01 "
            f"AS DECIMAL({precision},2)) END)")


def percent_sql(part: str, whole: str, precision: int = 5) -> str:
    """``100 * part / whole`` rounded half up, as SQL text."""
    return ratio_sql(f"100 * ({part})", whole, precision)
