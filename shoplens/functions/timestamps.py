"""Column expressions for timestamp parsing and epoch-aligned tumbling windows."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from shoplens.functions.text import is_full_match

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MINUTES_PER_HOUR = 60
MINUTES_PER_DAY = 24 * MINUTES_PER_HOUR

# A date, optionally followed by a time with optional fractional seconds and UTC offset.
TIMESTAMP_PATTERN = (
    r"(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?)?"
)


def parse_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, or return null. A plain cast would also accept a bare year or time of day."""
    return when(is_full_match(text, TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def window_start(timestamp: Column | str, minutes: int) -> Column:
    """Return the start of the tumbling window of length ``minutes`` that contains the timestamp."""
    if minutes < 1:
        raise ValueError(f"a window lasts at least one minute, not {minutes}")
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(minutes * MICROS_PER_MINUTE)))


def add_minutes(timestamp: Column | str, minutes: Column | int) -> Column:
    return timestamp_micros(
        unix_micros(timestamp) + lit(minutes).cast("bigint") * MICROS_PER_MINUTE
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def windows_between(start: Column | str, end: Column | str, minutes: int) -> Column:
    """Return all window start times, from the window containing ``start`` through the one containing ``end``."""
    step = expr(f"INTERVAL {minutes} MINUTES")
    return sequence(window_start(start, minutes), window_start(end, minutes), step)
