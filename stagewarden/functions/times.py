"""Timestamp parsing and arithmetic.

All calculations use epoch microseconds, so results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
HOUR = 3_600 * SECOND
DAY = 24 * HOUR

# Inclusive bounds of the years 1 to 9999, in epoch microseconds.
_FIRST_MICROS = -62_135_596_800 * SECOND
_LAST_MICROS = 253_402_300_800 * SECOND - 1
_LONG_MIN, _LONG_MAX = -(2**63), 2**63 - 1

# Supported timestamp formats. Epoch values are seconds up to 10^10 and milliseconds above that.
_DATETIME_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_ZONED_DATETIME_PATTERN = rf"\A{_DATETIME_PATTERN}(?:Z|[+-]\d\d:\d\d)\z"
_COMPACT_DATETIME_PATTERN = r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)Z\z"
_EPOCH_SECONDS_PATTERN = r"\A0*(?:\d{1,10}|10000000000)\z"
_EPOCH_MILLIS_PATTERN = r"\A0*\d{11,15}\z"
_MIDNIGHT = "T00:00:00"


@cache
def parse_time_text(column: str) -> Column:
    """Parse a string column in any of the services' time formats into a UTC timestamp.

    Accepts an ISO 8601 date, a datetime with optional fractional seconds and offset (UTC by
    default), the compact ``20260501T083000Z``, and epoch seconds or milliseconds. Returns null for
    other formats, invalid dates and years after 9999. Spark's cast is too lenient to use without
    validation: for example, it fills in today's date for a time-only string.
    """
    text = F.col(column)
    # Default date-only values to midnight. The regex below strips the suffix if a time is present.
    padded = F.concat(
        F.regexp_replace(text, _COMPACT_DATETIME_PATTERN, "$1-$2-$3T$4:$5:$6"),
        F.lit(_MIDNIGHT),
    )
    naive_datetime = F.regexp_extract(
        padded, rf"\A({_DATETIME_PATTERN})(?:{_MIDNIGHT})?\z", 1
    )
    return _null_if_out_of_range(
        F.when(text.rlike(_ZONED_DATETIME_PATTERN), text.try_cast("timestamp"))
        .when(
            text.rlike(_EPOCH_SECONDS_PATTERN), F.timestamp_seconds(text.cast("bigint"))
        )
        .when(
            text.rlike(_EPOCH_MILLIS_PATTERN), F.timestamp_millis(text.cast("bigint"))
        )
        .otherwise(F.concat(naive_datetime, F.lit("Z")).try_cast("timestamp"))
    )


def _null_if_out_of_range(timestamp: Column) -> Column:
    """Return the timestamp, or null if it falls outside the years 1 to 9999.

    Each bound is checked with an offset that overflows just past it. Comparisons would duplicate
    the whole parsing expression in the generated code, making it too large for the JVM to compile.
    """
    upper_offset = F.lit(_LONG_MAX - _LAST_MICROS)
    lower_offset = F.lit(_FIRST_MICROS - _LONG_MIN)
    upper_checked = F.try_add(F.unix_micros(timestamp), upper_offset) - upper_offset
    return F.timestamp_micros(
        F.try_subtract(upper_checked, lower_offset) + lower_offset
    )


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def plus_days(time: Column | str, days: int) -> Column:
    """Add ``days`` to a timestamp, treating each day as exactly 24 hours."""
    return F.timestamp_micros(F.unix_micros(time) + days * DAY)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional hours, negative if ``end`` is before ``start``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / HOUR


@cache
def within_lookback(time: str, as_of: str, days: int) -> Column:
    """Check whether ``time`` is at most ``days`` before ``as_of``. Null timestamps always pass."""
    return F.coalesce(F.col(time) >= plus_days(as_of, -days), F.lit(True))


def utc_date(time: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time) / (DAY // SECOND)).cast("int")
    )


def utc_week_start(time: Column | str) -> Column:
    """Return the Monday on or before the UTC date of a timestamp."""
    return F.trunc(utc_date(time), "week")


def format_utc_timestamp(time: Column | str) -> Column:
    """An instant as ``2026-05-01T08:30:00+00:00``, cut to whole seconds."""
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssxxx"}
    return F.to_csv(F.struct(time), options)


def as_utc(time: datetime) -> datetime:
    """Convert a datetime to UTC, treating naive values as UTC rather than local time."""
    return time.astimezone(UTC) if time.tzinfo else time.replace(tzinfo=UTC)
