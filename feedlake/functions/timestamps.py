"""Date and timestamp arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_sub,
    expr,
    lit,
    pmod,
    substring,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    weekday,
)

# Durations in microseconds.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a timestamp_ntz in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), expr(EPOCH_NTZ))


def utc_date(timestamp: Column | str) -> Column:
    return to_utc_ntz(timestamp).cast("date")


def floor_time(timestamp: Column | str, interval_micros: int) -> Column:
    """Round a timestamp down to a multiple of ``interval_micros`` since the Unix epoch (midnight UTC)."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(interval_micros)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from start to end, rounded toward negative infinity."""
    micros = micros_between(start, end)
    return call_function(
        "div", micros - pmod(micros, lit(MICROS_PER_SECOND)), lit(MICROS_PER_SECOND)
    )


def publication_date() -> Column:
    """Return the publication date in the publisher's local time. All daily facts are grouped by this date."""
    return expr("CAST(published_local AS date)")


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date, weekday(date))


def year_month(date: Column) -> Column:
    """Format a date as ``YYYY-MM``."""
    return substring(date.cast("string"), 1, 7)


def is_weekend(day_of_week: Column) -> Column:
    """Check whether a day of the week (1 = Sunday, 7 = Saturday) falls on a weekend."""
    return day_of_week.isin(1, 7)
