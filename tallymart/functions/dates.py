"""Date and time expressions whose results do not depend on the session's time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymart.functions.columns import as_column


def timestamp_literal(timestamp: datetime | None = None) -> Column:
    """Return a UTC ``timestamp_ntz`` literal, defaulting to now. Naive times are treated as UTC."""
    timestamp = timestamp or datetime.now(UTC)
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def day_of(timestamp: Column | str) -> Column:
    """Cast a ``timestamp_ntz`` to a date."""
    return as_column(timestamp).cast("date")


def month_of(timestamp: Column | str) -> Column:
    """Truncate a date or ``timestamp_ntz`` to the first day of its month."""
    return F.trunc(day_of(timestamp), "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds between two ``timestamp_ntz`` values, truncated toward zero."""
    return (as_column(end) - as_column(start)).cast("bigint")
