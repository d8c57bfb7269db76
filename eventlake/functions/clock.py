"""Derive dates and periods from epoch seconds.

All calculations use UTC seconds, so results are independent of the session time zone. Values outside the years
1 to 9999 (e.g. epoch milliseconds) return null instead of raising an error or producing a far-future date.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_seconds,
    try_make_timestamp_ntz,
    unix_seconds,
    when,
)

from eventlake.functions.numbers import floor_div

SECONDS_PER_HOUR = 3_600
HOURS_PER_DAY = 24
SECONDS_PER_DAY = HOURS_PER_DAY * SECONDS_PER_HOUR

# 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

# Maximum plausible delay between a reading's event time and its arrival in the landing zone.
MAX_DELAY_SECONDS = 30 * SECONDS_PER_DAY


def is_valid_epoch(seconds: Column) -> Column:
    """Return whether epoch seconds fall in the years 1 to 9999."""
    return seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)


def is_plausible_event_time(seconds: Column, landed_at: Column) -> Column:
    """Return whether an event time is within the 30 days before its arrival time, bounds inclusive."""
    arrival_seconds = unix_seconds(landed_at)
    return seconds.between(arrival_seconds - MAX_DELAY_SECONDS, arrival_seconds)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp."""
    return timestamp_seconds(_valid_epoch_or_null(seconds))


def period_start(seconds: Column, period_seconds: int) -> Column:
    """Return the start timestamp of the enclosing tumbling window of ``period_seconds``, aligned to the epoch."""
    valid_seconds = _valid_epoch_or_null(seconds)
    return timestamp_seconds(valid_seconds - pmod(valid_seconds, lit(period_seconds)))


def hours_since_epoch(seconds: Column) -> Column:
    """Return whole hours since the epoch. Unlike a timestamp, this gives the same partition path in any time zone."""
    return floor_div(_valid_epoch_or_null(seconds), SECONDS_PER_HOUR).cast("int")


def hour_of_day(seconds: Column) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return pmod(floor_div(seconds, SECONDS_PER_HOUR), lit(HOURS_PER_DAY)).cast("int")


def epoch_to_utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return _day(_valid_epoch_or_null(seconds))


def timestamp_to_utc_date(timestamp: Column) -> Column:
    """Convert a timestamp to a UTC date."""
    return _day(unix_seconds(timestamp))


def local_day(seconds: Column, time_zone: str) -> Column:
    """Convert epoch seconds to the local date in ``time_zone``."""
    return timestamp_to_utc_date(
        from_utc_timestamp(epoch_to_timestamp(seconds), time_zone)
    )


def date_key(date: Column) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return F.year(date) * 10_000 + F.month(date) * 100 + dayofmonth(date)


def try_make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from year, month and day, or return null if the date is invalid."""
    zero = lit(0)
    midnight = try_make_timestamp_ntz(
        when(year.between(1, 9999), year), month, day, zero, zero, zero
    )
    return midnight.cast("date")


def _valid_epoch_or_null(seconds: Column) -> Column:
    return when(is_valid_epoch(seconds), seconds)


def _day(seconds: Column) -> Column:
    return date_from_unix_date(floor_div(seconds, SECONDS_PER_DAY).cast("int"))
