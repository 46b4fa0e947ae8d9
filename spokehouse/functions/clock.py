"""Date and time helpers for timezone-naive timestamps.

Trip timestamps have no time zone. ``date_trunc``, ``date_format`` and ``timestampdiff`` would convert
them through the session time zone and shift any that fall in a daylight-saving gap. These functions
avoid all three, so their results do not depend on the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

from spokehouse.functions.rules import label_by_index

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

_EPOCH_OFFSET_SECONDS = (date(1970, 1, 1) - date(1, 1, 1)).days * 86_400


def epoch_seconds(timestamp: str) -> Column:
    """Convert ``timestamp`` to seconds since the Unix epoch, rounded down."""
    # unix_timestamp is much faster, but it rounds pre-1970 timestamps up to the next second.
    return expr(
        f"""IF({timestamp} >= TIMESTAMP_NTZ '1970-01-01', unix_timestamp({timestamp}),
               BIGINT({timestamp} - TIMESTAMP_NTZ '0001-01-01') - {_EPOCH_OFFSET_SECONDS})"""
    )


def seconds_between(start: str, end: str) -> Column:
    """Return ``end`` minus ``start`` in seconds, truncating both to whole seconds first."""
    return epoch_seconds(end) - epoch_seconds(start)


def truncate_to_interval(timestamp: str, minutes: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``minutes``, which must divide an hour evenly."""
    if minutes <= 0 or 60 % minutes:
        raise ValueError(f"slots of {minutes} minutes do not divide an hour")
    minute_sql = (
        "0"
        if minutes == 60
        else f"minute({timestamp}) - minute({timestamp}) % {minutes}"
    )
    return expr(
        f"CAST(DATE({timestamp}) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({timestamp}), {minute_sql})"
    )


def truncate_to_hour(timestamp: str) -> Column:
    return truncate_to_interval(timestamp, 60)


def month_start(timestamp: str) -> Column:
    """Return the first day of the month containing ``timestamp``, as a date."""
    return expr(f"trunc(DATE({timestamp}), 'month')")


def truncate_to_week(timestamp: str) -> Column:
    """Return the Monday on or before ``timestamp``, as a date."""
    return expr(f"trunc(DATE({timestamp}), 'week')")


def start_of_day(day: date) -> Column:
    return expr(f"TIMESTAMP_NTZ '{day.isoformat()}'")


def days_before(as_of: date, timestamp: str) -> Column:
    """Return the calendar days from ``timestamp`` to ``as_of``; negative for dates after ``as_of``."""
    return expr(f"datediff(DATE '{as_of.isoformat()}', DATE({timestamp}))")


def month_name(month: str) -> Column:
    """Return the full English name for a month number, regardless of locale."""
    return label_by_index(f"{month} - 1", MONTH_NAMES)


def is_weekend(timestamp: str) -> Column:
    return expr(f"weekday({timestamp}) >= 5")


def format_timestamp_millis(timestamp: str) -> Column:
    """Format ``timestamp`` as ``yyyy-MM-dd HH:mm:ss.SSS``."""
    # Casting to string drops trailing fractional zeros, and the decimal point too for whole seconds.
    return expr(
        f"rpad(substring_index(concat(STRING({timestamp}), '.'), '.', 2), 23, '0')"
    )
