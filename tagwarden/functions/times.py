"""Date and time helpers. Timestamps are `timestamp_ntz` in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagwarden.functions.text import matches_whole

MICROS_PER_SECOND = 1_000_000


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return to_naive_utc(datetime.now(timezone.utc))


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be in UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def time_literal(dt: datetime) -> Column:
    """Return a `timestamp_ntz` literal. `F.lit` would interpret the datetime in the system time zone."""
    return F.lit(to_naive_utc(dt).isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a `timestamp_ntz` to microseconds since the Unix epoch."""
    seconds = (timestamp - time_literal(datetime(1970, 1, 1))).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("long")


def parse_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format. Return null for other formats and invalid dates."""
    return F.when(
        matches_whole(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"), text.try_cast("date")
    )
