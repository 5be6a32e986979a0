"""Calendar attributes of order dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_midnight(d: Column | str) -> Column:
    """Timestamp of midnight UTC starting a date."""
    col = F.col(d) if isinstance(d, str) else d
    return F.timestamp_micros(
        F.unix_date(col).cast("long") * F.lit(MICROS_PER_DAY))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of the day (0 to 23) of a timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.pmod(F.floor(F.unix_micros(col) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def date_id(d: Column | str) -> Column:
    """Integer key of a date, yyyyMMdd."""
    col = F.col(d) if isinstance(d, str) else d
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


def month_part(id_col: Column | str) -> Column:
    """Partition name (yyyyMM) of a ``date_id``; ``none`` without a date."""
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.coalesce(F.floor(col / 100).cast("string"), F.lit("none"))


def month_index(year: Column | str, month: Column | str) -> Column:
    """Months since year 0, so that calendar neighbours differ by one."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return y * 12 + m - 1


def month_start(index: Column | str) -> Column:
    """First day of the month with the given ``month_index``."""
    t = F.col(index) if isinstance(index, str) else index
    return F.make_date(F.floor(t / 12).cast("int"), (t % 12 + 1).cast("int"), F.lit(1))


def month_name(d: Column | str) -> Column:
    """Full English month name (January)."""
    col = F.col(d) if isinstance(d, str) else d
    return F.date_format(col, "MMMM")


def iso_weekday(d: Column | str) -> Column:
    """ISO weekday: Monday 1 to Sunday 7."""
    col = F.col(d) if isinstance(d, str) else d
    return (F.weekday(col) + 1).cast("int")


def weekday_name(d: Column | str) -> Column:
    """Full English weekday name (Monday)."""
    col = F.col(d) if isinstance(d, str) else d
    return F.date_format(col, "EEEE")


def calendar_columns(d: str = "order_date") -> list[Column]:
    """All calendar attributes of the date dimension."""
    col = F.col(d)
    return [
        date_id(col).alias("date_id"),
        col.alias("order_date"),
        F.year(col).cast("int").alias("year"),
        F.quarter(col).cast("int").alias("quarter"),
        F.month(col).cast("int").alias("month"),
        month_name(col).alias("month_name"),
        iso_weekday(col).alias("weekday"),
        weekday_name(col).alias("weekday_name"),
    ]
