"""UTC time arithmetic on epoch microseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dipwatch.functions.numbers import floor_div

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
HOURS_PER_DAY = 24
DAY = HOURS_PER_DAY * HOUR


def add_micros(timestamp: Column | str, micros: int) -> Column:
    """Add ``micros`` microseconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


def period_index(timestamp: Column | str, period_micros: int) -> Column:
    """Return the index, counted from the epoch, of the tumbling window that contains the timestamp."""
    return floor_div(F.unix_micros(timestamp), period_micros)


def period_start(timestamp: Column | str, period_micros: int) -> Column:
    """Return the start of the tumbling window that contains the timestamp."""
    return F.timestamp_micros(period_index(timestamp, period_micros) * period_micros)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return F.pmod(period_index(timestamp, HOUR), F.lit(HOURS_PER_DAY)).cast("int")


def count_distinct_hours(timestamp: Column | str) -> Column:
    """Count a group's distinct UTC hours of day, using a bitmask to avoid the extra shuffle of a distinct count."""
    return F.bit_count(
        F.bit_or(F.call_function("shiftleft", F.lit(1), utc_hour(timestamp)))
    )


def check_time(day: Column | str) -> Column:
    """Return the scheduled check time for a day: 12:00 UTC on the following day."""
    return F.timestamp_micros((F.unix_date(day).cast("bigint") + 1) * DAY + 12 * HOUR)
