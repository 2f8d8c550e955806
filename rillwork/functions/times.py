"""Timestamp and window expressions. All use epoch arithmetic, so they are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    sequence,
    timestamp_micros,
    timestamp_millis,
    transform,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

from rillwork.functions import ColumnOrName, as_column
from rillwork.functions.numbers import floor_to_multiple

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# ISO-8601 with seconds, optional fractional seconds and an explicit time zone.
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,9})?(?:Z|[+-]\d\d:\d\d)\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark's ``window`` and ``withWatermark``."""
    return f"{to_micros(duration)} microseconds"


def parse_instant(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp with a time zone, truncating to milliseconds. Return null for any other input."""
    text = as_column(text)
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        timestamp_millis(unix_millis(text.try_cast("timestamp"))),
    )


def shift(time: ColumnOrName, by: timedelta) -> Column:
    """Add the duration ``by`` to the timestamp ``time``."""
    return timestamp_micros(unix_micros(time) + to_micros(by))


def window_start(time: ColumnOrName, size: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window of the given size that contains ``time``."""
    return timestamp_micros(floor_to_multiple(unix_micros(time), to_micros(size)))


def window_starts(
    start_time: ColumnOrName, end_time: ColumnOrName, size: timedelta
) -> Column:
    """Return an array of the :func:`window_start` values covering ``start_time`` to ``end_time``, inclusive."""
    first_start, last_start = (
        floor_to_multiple(unix_micros(time), to_micros(size))
        for time in (start_time, end_time)
    )
    return transform(
        sequence(first_start, last_start, lit(to_micros(size))),
        lambda start: timestamp_micros(start),
    )


def utc_date(time: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(time) / DAY.total_seconds()).cast("int")
    )


def window_key(key: ColumnOrName, start: ColumnOrName) -> Column:
    """Combine a key and its window start into a composite record key: ``key@startMillis``."""
    return concat(key, lit("@"), unix_millis(start).cast("string"))
