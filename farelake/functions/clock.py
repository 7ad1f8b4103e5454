"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

Trip timestamps are in local time. ``date_trunc`` and ``timestampdiff`` convert through the session
time zone, which shifts values that fall in a DST transition. These helpers avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600


def timestamp_ntz_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal, e.g. ``timestamp_ntz_literal("2024-03-01")``."""
    return F.lit(text).cast("timestamp_ntz")


def exact_epoch_seconds(timestamp: Column) -> Column:
    """Return seconds since 1970-01-01 as a decimal, including fractional seconds."""
    return (timestamp - timestamp_ntz_literal("1970-01-01")).cast("decimal(19,6)")


def epoch_seconds(timestamp: Column) -> Column:
    """Return seconds since 1970-01-01, rounded down to an integer."""
    # unix_timestamp is cheaper, but it rounds fractional seconds up before 1970.
    return F.when(
        timestamp >= timestamp_ntz_literal("1970-01-01"), F.unix_timestamp(timestamp)
    ).otherwise(F.floor(exact_epoch_seconds(timestamp)).cast("bigint"))


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since 1970-01-01."""
    return (exact_epoch_seconds(timestamp) * MICROS_PER_SECOND).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert whole seconds since 1970-01-01 to a ``timestamp_ntz``."""
    return timestamp_ntz_literal("1970-01-01") + F.expr("INTERVAL '1' SECOND") * seconds


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``; the inverse of :func:`epoch_micros`."""
    return (
        timestamp_ntz_literal("1970-01-01")
        + F.expr("INTERVAL '0.000001' SECOND") * micros
    )


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains ``timestamp``."""
    return F.floor(epoch_seconds(timestamp) / bucket_seconds)


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return from_epoch_seconds(
        time_bucket(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` after truncating both to whole seconds; may be zero or negative."""
    return epoch_seconds(end) - epoch_seconds(start)


def month_label(timestamp: Column) -> Column:
    """Format a timestamp or date as ``YYYY-MM``."""
    return F.substring_index(F.to_date(timestamp).cast("string"), "-", 2)


def day_label(timestamp: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DD``, or ``none`` if it is null."""
    return F.coalesce(F.to_date(timestamp).cast("string"), F.lit("none"))


def iso_weekday(timestamp: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(timestamp) + 1


def is_weekend(timestamp: Column) -> Column:
    """Return true for Saturdays and Sundays."""
    return iso_weekday(timestamp) >= 6
