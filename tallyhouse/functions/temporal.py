"""Date and time expressions that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
HOURS_PER_WEEK = 7 * 24

# A time of day is represented as the interval since midnight.
TIME_OF_DAY = "interval hour to second"


def in_year(day: Column, year: int) -> Column:
    """Check whether a date is in a calendar year. Unlike ``F.year``, a range allows predicate pushdown."""
    return day.between(date(year, 1, 1), date(year, 12, 31))


def start_of_day(timestamp: Column) -> Column:
    """Return the start of the day for a date or ``timestamp_ntz``."""
    return timestamp.cast("date").cast("timestamp_ntz")


def hour_start(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour; ``F.date_trunc`` would apply daylight saving time."""
    return start_of_day(timestamp) + F.make_dt_interval(hours=F.hour(timestamp))


def hour_of_week(timestamp: Column) -> Column:
    """Return the number of full hours since Monday 00:00 for a ``timestamp_ntz``."""
    return F.weekday(timestamp.cast("date")) * 24 + F.hour(timestamp)


def seconds_of_day(time_of_day: Column) -> Column:
    """Convert a time of day to seconds since midnight."""
    return time_of_day.cast("bigint")


def seconds_until(start: Column, end: Column) -> Column:
    """Return the seconds between two times of day, wrapping past midnight if ``end`` is before ``start``."""
    return F.pmod(seconds_of_day(end) - seconds_of_day(start), F.lit(SECONDS_PER_DAY))


def format_time_of_day(time_of_day: Column) -> Column:
    """Format a time of day as ``HH:mm:ss``."""
    dummy_timestamp = start_of_day(F.lit(date(2000, 1, 1))) + time_of_day
    return F.substring_index(dummy_timestamp.cast("string"), " ", -1)
