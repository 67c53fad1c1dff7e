"""Timestamps are stored as TIMESTAMP_NTZ in UTC, so the session time zone never affects results."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch() -> Column:
    return F.expr("timestamp_ntz '1970-01-01'")


def as_utc(timestamp: Column) -> Column:
    """Convert a zoned timestamp, e.g. from a file or Kafka record, to TIMESTAMP_NTZ in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch())


def month_start(timestamp: Column) -> Column:
    return F.trunc(timestamp.cast("date"), "month")
