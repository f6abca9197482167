"""Calendar helpers over zone-less timestamps.

Months are keyed by the DATE of their 1st (``trunc``), never by
``date_trunc``, which would turn a ``timestamp_ntz`` into a zoned timestamp.
Ranges are half-open: ``[lo, hi)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_text(value) -> str:
    if isinstance(value, dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, dt.date):
        return value.strftime("%Y-%m-%d 00:00:00")
    return str(value)


def ts_lit(value) -> Column:
    """A ``timestamp_ntz`` literal from text, a date or a datetime."""
    return F.lit(_as_text(value)).cast("timestamp_ntz")


def date_lit(value) -> Column:
    """A DATE literal from text, a date or a datetime."""
    return F.to_date(ts_lit(value))


def month_start(ts: Column) -> Column:
    """The 1st of the timestamp's month, as a DATE."""
    return F.trunc(ts, "month")


def as_ts(d: Column) -> Column:
    """Midnight at the start of a DATE, as ``timestamp_ntz``."""
    return d.cast("timestamp_ntz")


def next_month_start(ts: Column) -> Column:
    """The 1st of the following month, as a DATE."""
    return F.add_months(F.trunc(ts, "month"), 1)


def month_text(d: Column) -> Column:
    """Two-digit month number, '01' to '12' (integer arithmetic, no formatter)."""
    return F.lpad(F.month(d).cast("string"), 2, "0")


def year_text(d: Column) -> Column:
    """Four-digit calendar year (integer arithmetic, no formatter)."""
    return F.lpad(F.year(d).cast("string"), 4, "0")


def month_sequence(lo_month: Column, hi_month: Column) -> Column:
    """Array of month starts from ``lo_month`` through ``hi_month``.

    Reversed or NULL bounds give an empty array (``sequence`` itself would
    fail on a reversed range).
    """
    return F.when(
        lo_month.isNotNull() & hi_month.isNotNull() & (lo_month <= hi_month),
        F.sequence(lo_month, hi_month, F.expr("INTERVAL 1 MONTH")),
    ).otherwise(F.array().cast("array<date>"))


def parse_day(text: str | None) -> Column | None:
    """Midnight of a ``dd.MM.yyyy`` day, or None when no day is given."""
    if text is None:
        return None
    return F.to_timestamp_ntz(F.lit(text), F.lit("dd.MM.yyyy"))
