"""UTC calendar buckets of timestamps, independent of the session time zone.

Spark's ``date_trunc`` and ``to_date`` work in the session time zone. Feedback
volumes are stated per UTC hour, day, ISO week (starting Monday) and month, so
these expressions derive them from epoch seconds instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86400
_HOUR = 3600
# 1970-01-01 was a Thursday: add 3 to count days from a Monday.
_MONDAY_SHIFT = 3


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_hour(ts: Column | str) -> Column:
    """The timestamp truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / _HOUR) * _HOUR)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of the timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / _DAY).cast("int"))


def utc_week_start(ts: Column | str) -> Column:
    """The Monday (UTC date) of the week holding the timestamp."""
    days = F.floor(F.unix_seconds(_col(ts)) / _DAY)
    return F.date_from_unix_date((days - F.pmod(days + _MONDAY_SHIFT, F.lit(7))).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """The first day of the UTC month of the timestamp."""
    return F.trunc(utc_date(ts), "month")
