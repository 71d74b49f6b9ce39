"""Date and timestamp expressions. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    try_to_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

# The feed's timestamp (2024-Jan-05 13:07) and date (2024-01-05) formats.
_MONTH_PATTERN = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
_TIMESTAMP_PATTERN = rf"\A\d{{4}}-(?:{_MONTH_PATTERN})-\d\d \d\d:\d\d\z"
_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"

SECONDS_PER_MINUTE = 60
SECONDS_PER_DAY = 24 * 60 * SECONDS_PER_MINUTE


def approach_time(text: Column) -> Column:
    """A real minute written like ``2024-Jan-05 13:07``; null for anything else."""
    timestamp = try_to_timestamp(concat(text, lit("Z")), lit("yyyy-MMM-dd HH:mmX"))
    return when(text.rlike(_TIMESTAMP_PATTERN), timestamp)


def iso_date(text: Column) -> Column:
    """Parse a date formatted like ``2024-01-05``, returning null if invalid."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def time_bucket(instant: Column, seconds: int) -> Column:
    """Return a timestamp's bucket index, using buckets of ``seconds`` from the Unix epoch."""
    return floor(unix_seconds(instant) / seconds)


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(instant, SECONDS_PER_DAY).cast("int"))


def exceeds_time_gap(later: Column, earlier: Column, seconds: int) -> Column:
    """Return whether ``later`` is more than ``seconds`` after ``earlier``, to the microsecond."""
    return unix_micros(later) - unix_micros(earlier) > seconds * 1_000_000
