"""Date parsing and calendar keys.

Each format is recognised by one pattern check and then converted with a
cast to ``timestamp_ntz`` (or ``try_make_timestamp_ntz`` for day-first text).
Zone-less conversions never depend on the session time zone, and an
impossible date (31-02-2024) becomes null rather than an error.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplake.functions.text import strip

_ISO_TIMESTAMP = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])$"
_DAY_FIRST = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})$"
_ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"


def _matches(s: Column, pattern: str) -> Column:
    return F.coalesce(s.rlike(pattern), F.lit(False))


def parse_iso_timestamp(s: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as timestamp_ntz; null when absent or impossible.

    The pattern is checked first, then the text is cast; a cast to a
    zone-less timestamp involves no time zone and rejects impossible dates.
    """
    return F.when(_matches(s, _ISO_TIMESTAMP), s.try_cast("timestamp_ntz"))


def parse_day_first(s: Column) -> Column:
    """``d-M-yyyy`` text (day first) as midnight timestamp_ntz."""
    day = F.substring_index(s, "-", 1).cast("int")
    month = F.substring_index(F.substring_index(s, "-", 2), "-", -1).cast("int")
    year = F.substring_index(s, "-", -1).cast("int")
    return F.when(_matches(s, _DAY_FIRST), F.try_make_timestamp_ntz(
        year, month, day, F.lit(0), F.lit(0), F.lit(0)))


def parse_iso_date(s: Column) -> Column:
    """``yyyy-MM-dd`` text as midnight timestamp_ntz."""
    return F.when(_matches(s, _ISO_DATE), s.try_cast("date").cast("timestamp_ntz"))


def repair_order_date(c: Column, formats: Sequence[str] = ()) -> Column:
    """Struct ``(ts, fixed)``: the order date read by the first format that fits.

    Formats, in order: ``yyyy-MM-dd HH:mm:ss``, then day-first ``d-M-yyyy``,
    then ``yyyy-MM-dd``, then the caller's ``formats`` (Spark datetime patterns).
    ``fixed`` is true when a fallback format was needed.
    """
    s = strip(c)
    iso = parse_iso_timestamp(s)
    others = [F.try_to_timestamp(s, F.lit(f)).cast("timestamp_ntz") for f in formats]
    fallback = F.coalesce(parse_day_first(s), parse_iso_date(s), *others)
    return F.struct(
        F.coalesce(iso, fallback).alias("ts"),
        (iso.isNull() & fallback.isNotNull()).alias("fixed"),
    )


def ts_literal(value: dt.datetime | str | Column) -> Column:
    """A zone-less timestamp literal, built from text so no time zone applies."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(value).cast("timestamp_ntz")


def year_month(ts: Column) -> Column:
    """``yyyy-MM`` text of a timestamp or date; null stays null."""
    return F.date_format(ts, "yyyy-MM")


def month_number(ts: Column) -> Column:
    """Months since year 0 (12 * year + month), for month-index arithmetic."""
    return F.year(ts) * 12 + F.month(ts)
