"""Timestamp expressions that are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    hour,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
)

_EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, as stored in the tables."""
    return datetime.now(UTC).replace(tzinfo=None)


def moment(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Naive datetimes are assumed to be in UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return expr(f"timestamp_ntz '{timestamp.isoformat(sep=' ')}'")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), moment(_EPOCH))


def from_utc_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` in UTC to a ``timestamp``; the inverse of `to_utc_ntz`."""
    return timestamp_seconds((timestamp - moment(_EPOCH)).cast("decimal(19,6)"))


def hour_start(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    return timestamp_add(
        "HOUR", hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def whole_seconds(interval: Column) -> Column:
    """Convert a day-time interval to seconds, truncating any fraction."""
    return interval.cast("bigint")
