"""Time arithmetic on wall-clock (timestamp_ntz) columns.

All source times are wall-clock with no zone, so nothing here depends on the
session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_diff(start: Column, end: Column) -> Column:
    """Calendar dates from ``start``'s date to ``end``'s date: midnights crossed.

    From 23:00 to 01:00 two dates later this is 2, not the elapsed whole days.
    """
    return F.datediff(end.cast("date"), start.cast("date")).cast("long")


def add_days(ts: Column, days: int) -> Column:
    """``ts`` plus whole days, keeping the time of day."""
    return ts + F.make_dt_interval(F.lit(days))


def sub_hours(ts: Column, hours: int) -> Column:
    """``ts`` minus whole hours."""
    return ts - F.make_dt_interval(F.lit(0), F.lit(hours))


def month_text(ts: Column) -> Column:
    """'YYYY-MM' of a timestamp."""
    return F.date_format(ts, "yyyy-MM")


def day_bucket(ts: Column, width_days: int) -> Column:
    """Number of the ``width_days``-wide calendar bucket holding ``ts``.

    Used to split a patient's timeline into bounded pieces: two times at most
    ``width_days - 1`` calendar days apart fall in the same or adjacent buckets.
    """
    return F.floor(F.unix_date(ts.cast("date")) / F.lit(width_days)).cast("long")


def hours_between(start: Column, end: Column) -> Column:
    """Elapsed hours from ``start`` to ``end`` as a fraction (negative if earlier)."""
    return (F.timestamp_diff("MICROSECOND", start, end) / 3.6e9).cast("double")


_HAS_ZONE = re.compile(r"(Z|UTC|[+-]\d\d:?\d\d)$")


def utc_instant(value) -> Column:
    """An instant column; text without a zone is read as UTC, whatever the session zone."""
    if isinstance(value, Column):
        return value.cast("timestamp")
    if isinstance(value, str) and not _HAS_ZONE.search(value.strip()):
        value = value.strip()
        # A plain date is its midnight.
        value += "Z" if ":" in value else " 00:00:00Z"
    return F.lit(value).cast("timestamp")
