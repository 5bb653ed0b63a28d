"""Date and time arithmetic on epoch seconds, in UTC regardless of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    hour,
    minute,
    pmod,
    second,
    try_add,
    try_multiply,
    unix_date,
)

DAY = 86_400
WEEK = 7 * DAY

# The epoch fell on a Thursday, so the first Sunday began three days later.
_FIRST_SUNDAY_OFFSET = 3 * DAY
_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def year_start_epoch(year: int) -> int:
    """Return the start of the calendar year in epoch seconds."""
    return int(datetime(year, 1, 1, tzinfo=timezone.utc).timestamp())


def nearest_week(seconds: Column) -> Column:
    """Round epoch seconds to the nearest Sunday 00:00. Wednesday noon rounds up."""
    shifted = seconds + WEEK // 2
    return shifted - pmod(shifted - _FIRST_SUNDAY_OFFSET, WEEK)


def utc_text(seconds: Column) -> Column:
    """Format epoch seconds as a UTC timestamp string, e.g. '2023-03-08 14:05:09'."""
    elapsed = try_multiply(expr("INTERVAL '1' SECOND"), seconds)
    return try_add(expr(_NTZ_EPOCH), elapsed).cast("string")


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(seconds / DAY).try_cast("int"))


def ntz_to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch seconds, interpreting it as UTC.

    Uses the individual date and time fields because `timestamp_diff` would apply daylight saving.
    """
    midnight = unix_date(timestamp.cast("date")).cast("long") * DAY
    return (
        midnight + hour(timestamp) * 3600 + minute(timestamp) * 60 + second(timestamp)
    )
