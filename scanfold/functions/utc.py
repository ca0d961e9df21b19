"""UTC date and time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
)

from scanfold.functions.columns import ColumnOrName

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
_MICROS_PER_SECOND = 1_000_000


def slot(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the index of the time bucket containing ``timestamp``, for buckets of ``seconds`` since the epoch."""
    return floor(unix_seconds(timestamp) / seconds)


def hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(slot(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR)


def day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(slot(timestamp, SECONDS_PER_DAY).cast("int"))


def month(timestamp: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(day(timestamp), "month")


def add_seconds(timestamp: ColumnOrName, seconds: int) -> Column:
    """Add ``seconds`` to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + seconds * _MICROS_PER_SECOND)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional seconds; negative if ``end`` is before ``start``."""
    return (unix_micros(end) - unix_micros(start)) / _MICROS_PER_SECOND
