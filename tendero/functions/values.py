"""Null, NaN and time helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def nan_to_null(col: Column | str) -> Column:
    """A floating-point NaN means a missing value: map it to null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def utc_day(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def day_end_micros(day: Column | str) -> Column:
    """Microseconds since the epoch at the end (exclusive) of a UTC day."""
    d = F.col(day) if isinstance(day, str) else day
    return (F.unix_date(d).cast("long") + F.lit(1)) * F.lit(MICROS_PER_DAY)


def strip_space(col: Column | str) -> Column:
    """Remove leading and trailing white space (any Unicode white space)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def normal_form(col: Column | str) -> Column:
    """Text with surrounding white space removed and lower-cased."""
    return F.lower(strip_space(col))


def zero_if_null(col: Column) -> Column:
    """Sums over no rows, or over nulls only, count as 0."""
    return F.coalesce(col, F.lit(0))
