"""Date and period rules as built-in Spark expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A zone-less timestamp literal for ``value`` (a date means its midnight).

    Built from its text, so it is the same wall-clock time in every session
    time zone; a Python ``datetime`` literal would become a zoned timestamp
    first and shift by the session's offset when cast. Constant folding turns
    it into a plain literal, so comparisons with it still reach the Parquet
    scan as pushed filters.
    """
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def month_start(day: dt.date) -> dt.date:
    """First day of ``day``'s month."""
    return day.replace(day=1)


def previous_month_start(day: dt.date) -> dt.date:
    """First day of the month before ``day``'s month (January gives December)."""
    first = month_start(day)
    return (first - dt.timedelta(days=1)).replace(day=1)


def in_previous_month(c: str | Column, as_of: dt.date) -> Column:
    """Half-open test for the calendar month before ``as_of``'s month.

    Bounds are literals, so the range reaches the Parquet scan as a pushed
    filter and row groups outside the month are skipped.
    """
    col = _col(c)
    return (col >= ntz_literal(previous_month_start(as_of))) & (col < ntz_literal(month_start(as_of)))


def in_date_range(c: str | Column, start: dt.date, end: dt.date) -> Column:
    """Times whose date lies between ``start`` and ``end``, both inclusive."""
    col = _col(c)
    return (col >= ntz_literal(start)) & (col < ntz_literal(end + dt.timedelta(days=1)))


def utc_day(c: str | Column, source_tz: str = "UTC") -> Column:
    """UTC calendar date of a zone-less time recorded in ``source_tz``."""
    col = _col(c)
    if source_tz == "UTC":
        return F.to_date(col)
    return F.to_date(F.convert_timezone(F.lit(source_tz), F.lit("UTC"), col))


def parse_slash_date(c: str | Column) -> Column:
    """``MM/DD/YYYY`` text to a date; anything else, or an impossible date, is null."""
    col = _col(c)
    return F.when(
        col.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"),
        F.try_to_date(col, "MM/dd/yyyy"),
    )


# Date formats of the written reports: case sheets, bank sheets and file names.
REPORT_DATE = "MM/dd/yyyy"
SHEET_DATE = "M/d/yyyy"
FILE_DATE = "MM.dd.yyyy"


def format_report_date(c: str | Column, pattern: str = REPORT_DATE) -> Column:
    """A date or time as report text, e.g. ``03/05/2021``."""
    return F.date_format(_col(c), pattern)
