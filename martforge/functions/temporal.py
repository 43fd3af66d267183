"""Time arithmetic on zone-less timestamps.

Subtracting two ``TIMESTAMP_NTZ`` values gives a day-time interval computed
from the wall-clock values alone, so these results never depend on the
session time zone or on daylight-saving changes.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ntz(value: str | _dt.datetime | None) -> Column:
    """A ``TIMESTAMP_NTZ`` literal (``F.lit`` of a datetime would carry a zone)."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero.

    2023-01-01 23:00 to 2023-03-03 01:00 is 60; a delivery 36 hours before
    the purchase is -1.  NULL if either side is NULL.
    """
    return F.extract(F.lit("DAY"), _c(end) - _c(start)).cast("int")


def interval_seconds(interval: Column) -> Column:
    """Exact signed seconds of a day-time interval, as decimal."""
    return (
        F.extract(F.lit("DAY"), interval).cast("decimal(20,6)") * 86400
        + F.extract(F.lit("HOUR"), interval) * 3600
        + F.extract(F.lit("MINUTE"), interval) * 60
        + F.extract(F.lit("SECOND"), interval)
    )


def interval_hours(start: Column | str, end: Column | str) -> Column:
    """Signed exact hours from ``start`` to ``end`` as double (90 minutes is 1.5)."""
    return interval_seconds(_c(end) - _c(start)).cast("double") / F.lit(3600.0)


def month_start(ts: Column | str) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(_c(ts).cast("date"), "month")
