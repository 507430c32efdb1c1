"""Arithmetic on timestamps without a time zone (`TIMESTAMP_NTZ`).

Spark's `date_trunc`, `date_format` and `timestampdiff` convert these values through the session time zone,
which shifts timestamps that fall in a daylight saving gap. These expressions are time zone independent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 60
DAY = 24 * HOUR
WEEK = 7 * DAY

# Midnight on a Monday before any real timestamp, so offsets are positive and weeks start on Monday.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def int_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division."""
    return F.call_function("div", dividend, F.lit(divisor))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (end - start).cast("long")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the number of whole minutes from `start` to `end`."""
    return int_divide(seconds_between(start, end), 60)


def to_minute_index(timestamp: Column) -> Column:
    """Convert `timestamp` to the number of whole minutes since a fixed origin."""
    return minutes_between(F.expr(_ORIGIN), timestamp)


def from_minute_index(minute_index: Column) -> Column:
    """Convert a `to_minute_index` value back to the timestamp at the start of that minute."""
    return F.expr(_ORIGIN) + F.expr("INTERVAL '1' MINUTE") * minute_index


def period_start(timestamp: Column, minutes: Column | int) -> Column:
    """Floor `timestamp` to the start of its period. Periods are aligned to midnight and to Monday."""
    return from_minute_index(int_divide(to_minute_index(timestamp), minutes) * minutes)


def month_start(timestamp: Column) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")


def format_iso_minute(timestamp: Column) -> Column:
    """The time cut to the minute, like `2024-01-04T23:00`."""
    return F.replace(
        F.substring_index(timestamp.cast("string"), ":", 2), F.lit(" "), F.lit("T")
    )
