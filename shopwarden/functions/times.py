"""Epoch timestamp conversions. Values outside the years 1970 to 9999 are invalid and yield null."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, when

from shopwarden.functions.numbers import integer_divide

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
MAX_EPOCH_MS = 253_402_300_799_999
# Clients mix units in one field: values below this threshold are seconds, the rest milliseconds.
EPOCH_MILLIS_THRESHOLD = 10_000_000_000


def from_millis(millis: Column) -> Column:
    """Return integer epoch milliseconds unchanged, or null if out of range."""
    return when((millis >= 0) & (millis <= MAX_EPOCH_MS), millis)


def from_seconds(seconds: Column) -> Column:
    """Convert integer epoch seconds to epoch milliseconds."""
    return when(
        (seconds >= 0) & (seconds <= MAX_EPOCH_MS // SECOND_MS), seconds * SECOND_MS
    )


def is_valid_epoch(epoch: Column) -> Column:
    """Check that a value is in range for `from_seconds_or_millis`. Supports predicate pushdown."""
    return (epoch > -1) & (epoch < MAX_EPOCH_MS + 1)


def from_seconds_or_millis(epoch: Column) -> Column:
    """Truncate to an integer and convert to epoch milliseconds, inferring the unit by magnitude."""
    multiplier = when(epoch < EPOCH_MILLIS_THRESHOLD, SECOND_MS).otherwise(1)
    return when(is_valid_epoch(epoch), epoch.cast("bigint")) * multiplier


def utc_day(millis: Column) -> Column:
    """Convert valid epoch milliseconds to a UTC date."""
    return date_from_unix_date(integer_divide(millis, DAY_MS).cast("int"))
