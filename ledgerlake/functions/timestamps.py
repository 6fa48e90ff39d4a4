"""Timestamp parsing, UTC buckets and epoch formatting.

Expressions are independent of the session time zone where that is cheap: buckets are computed
from epoch microseconds, so a day or an hour is always the UTC one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date, 'T', time, optional 1-6 fraction digits, then Z or +HH:MM / -HH:MM.
ISO_8601_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(text: str | Column) -> Column:
    """ISO-8601 text with an explicit zone to a UTC instant; anything else gives NULL, never an error.

    The layout is checked strictly by pattern first (no blanks, no bare epoch digits, no words);
    impossible dates and times (month 13, hour 25, February 30, second 60, an offset beyond
    +/-18:00) fail the cast and give NULL through ``try_cast``.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_8601_PATTERN), t.try_cast("timestamp"))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant, whatever the session zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """The instant truncated to its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def time_bucket(ts: str | Column, unit: str) -> Column:
    """Partition value of a timestamp: ``day`` (a date) or ``hour`` (a timestamp), both in UTC."""
    if unit == "day":
        return utc_date(ts)
    if unit == "hour":
        return utc_hour(ts)
    raise ValueError(f"unknown time bucket {unit!r}; use 'day' or 'hour'")


def epoch_millis(ts: str | Column) -> Column:
    """Whole milliseconds since 1970-01-01 UTC, rounded down."""
    return F.unix_millis(_col(ts))


def format_epoch_millis(ms: str | Column) -> Column:
    """Epoch milliseconds rendered as ``YYYY-MM-DD HH:MM:SS UTC`` (24-hour clock, seconds truncated).

    Renders in the session zone, which the jobs pin to UTC (``ledgerlake.session.pin_utc``).
    """
    seconds = F.floor(_col(ms) / F.lit(1000))
    return F.concat(F.date_format(F.timestamp_seconds(seconds), "yyyy-MM-dd HH:mm:ss"), F.lit(" UTC"))
