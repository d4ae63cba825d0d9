"""Epoch-based time arithmetic, so results are independent of the session time zone."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# Epoch seconds at the start of years 1 and 10000.
MIN_EPOCH_SECOND = -62_135_596_800
END_EPOCH_SECOND = 253_402_300_800


def day_start_epoch(day: date) -> int:
    """Return the start of a UTC day in epoch seconds."""
    return (day - date(1970, 1, 1)).days * DAY


def is_valid_event_time(epoch_seconds: Column) -> Column:
    """Check whether epoch seconds fall in years 1 to 9999. False for NaN and infinity."""
    return (epoch_seconds >= MIN_EPOCH_SECOND) & (epoch_seconds < END_EPOCH_SECOND)


def event_time(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp truncated to microseconds, or null if invalid."""
    return when(is_valid_event_time(epoch_seconds), epoch_seconds.try_cast("timestamp"))


def floor_time(timestamp: Column | str, seconds: Column | int) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned interval of ``seconds``."""
    return timestamp_seconds(floor(unix_seconds(timestamp) / seconds) * seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return (pmod(unix_seconds(timestamp), DAY) / HOUR).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def arrival_epoch_seconds() -> Column:
    """Return a message's arrival in whole epoch seconds, used as processing time in replays."""
    return unix_seconds("arrived_at")


def arrival_sort_key() -> Column:
    """Pack arrival time and message ID into one numeric sort key that supports hash aggregation."""
    micros = unix_micros("arrived_at").cast("decimal(18, 0)")
    return micros * lit(Decimal(2**64)) + col("message_id")


def finite_or_null(number: Column) -> Column:
    """Return ``number``, or null if it is NaN or infinite."""
    return when(F.abs(number) < float("inf"), number)
