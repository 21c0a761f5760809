"""Bucket timestamps by UTC day and hour, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds, the unit of ``unix_micros``.
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def time_bucket_index(time: Column, bucket_micros: int) -> Column:
    """Return the number of ``bucket_micros`` intervals since the Unix epoch, rounded down."""
    micros = F.unix_micros(time)
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(bucket_micros)), F.lit(bucket_micros)
    )


def utc_day(time: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket_index(time, MICROS_PER_DAY).cast("int"))


def utc_hour(time: Column) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return F.timestamp_micros(
        time_bucket_index(time, MICROS_PER_HOUR) * MICROS_PER_HOUR
    )
