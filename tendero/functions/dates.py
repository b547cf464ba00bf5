"""Parsing of the free-text sale date typed into sales files.

Recognised shapes, after surrounding white space is removed:

* ``iso``       yyyy-MM-dd
* ``iso_time``  yyyy-MM-dd HH:mm:ss
* ``dmy``       dd/MM/yyyy (day first)
* ``missing``   null or empty
* ``invalid``   anything else, including a known shape that names no real day

Spark's datetime parser is strict, so ``2024-02-30`` or hour 25 parse to null
and fall into ``invalid``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tendero.functions.values import strip_space

ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DMY_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def _parsed(text: Column, pattern: str) -> Column:
    return F.to_date(F.try_to_timestamp(text, F.lit(pattern)))


def sale_date_parts(col: Column | str) -> tuple[Column, Column]:
    """Return ``(sale_day, date_format)`` columns for a raw sale-date column."""
    raw = F.col(col) if isinstance(col, str) else col
    text = strip_space(raw)
    iso = F.when(text.rlike(ISO_SHAPE), _parsed(text, "yyyy-MM-dd"))
    iso_time = F.when(text.rlike(ISO_TIME_SHAPE), _parsed(text, "yyyy-MM-dd HH:mm:ss"))
    dmy = F.when(text.rlike(DMY_SHAPE), _parsed(text, "dd/MM/yyyy"))
    day = F.coalesce(iso, iso_time, dmy)
    fmt = (
        F.when(text.isNull() | (text == ""), F.lit("missing"))
        .when(iso.isNotNull(), F.lit("iso"))
        .when(iso_time.isNotNull(), F.lit("iso_time"))
        .when(dmy.isNotNull(), F.lit("dmy"))
        .otherwise(F.lit("invalid"))
    )
    return day, fmt


def sale_day(col: Column | str) -> Column:
    """The calendar day a raw sale date names, null when missing or invalid."""
    return sale_date_parts(col)[0]


def sale_date_format(col: Column | str) -> Column:
    """The shape of a raw sale date: iso, iso_time, dmy, missing or invalid."""
    return sale_date_parts(col)[1]


def iso_date_ok(col: Column | str) -> Column:
    """True when a sale date is missing (null or blank) or a real ISO date or date-time."""
    raw = F.col(col) if isinstance(col, str) else col
    text = strip_space(raw)
    iso = F.when(text.rlike(ISO_SHAPE), _parsed(text, "yyyy-MM-dd"))
    iso_time = F.when(text.rlike(ISO_TIME_SHAPE), _parsed(text, "yyyy-MM-dd HH:mm:ss"))
    return text.isNull() | (text == "") | iso.isNotNull() | iso_time.isNotNull()
