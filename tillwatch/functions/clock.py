"""Date and timestamp expressions. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    left,
    lit,
    substring,
    substring_index,
    timestamp_micros,
    unix_micros,
    when,
)

from tillwatch.functions.columns import floor_div, floor_to

# Durations in microseconds.
MICROS_PER_MILLISECOND = 1_000
MICROS_PER_SECOND = 1_000 * MICROS_PER_MILLISECOND
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?\z"
)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor_div(unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def bucket_start(timestamp: Column | str, seconds: int) -> Column:
    """Return the start of the epoch-aligned bucket containing a timestamp."""
    return timestamp_micros(
        floor_to(unix_micros(timestamp), seconds * MICROS_PER_SECOND)
    )


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return unix_micros(end) - unix_micros(start)


def parse_iso_time(text: Column) -> Column:
    """Parse a strict ISO-8601 timestamp, assuming UTC if it has no offset. Return null for invalid input."""
    # Apply the offset manually because a cast rejects offsets beyond 18 hours.
    sign, hours, minutes = (
        substring(text, start, length) for start, length in ((-6, 1), (-5, 2), (-2, 2))
    )
    offset_seconds = (hours.try_cast("int") * 60 + minutes.try_cast("int")) * 60
    local_time = when(sign.isin("+", "-"), left(text, F.length(text) - 6)).otherwise(
        substring_index(text, "Z", 1)
    )
    seconds_to_utc = (
        when(sign == "+", -offset_seconds)
        .when(sign == "-", offset_seconds)
        .otherwise(0)
    )
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        add_seconds(concat(local_time, lit("Z")).try_cast("timestamp"), seconds_to_utc),
    )
