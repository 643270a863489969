"""Date arithmetic on DATE and TIMESTAMP_NTZ values.

`date_trunc` and `date_format` convert a TIMESTAMP_NTZ through the session time zone, which can shift it by an
hour at a daylight saving time (DST) transition. These expressions avoid that conversion.
"""

from __future__ import annotations


def week_start(date: str) -> str:
    """Return the Monday on or before a date."""
    return f"trunc({date}, 'week')"


def hour_start(timestamp: str) -> str:
    """Truncate a timestamp to the hour."""
    return f"(CAST(to_date({timestamp}) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({timestamp})))"


def iso_seconds(timestamp: str) -> str:
    """Format a timestamp as ISO 8601 with second precision, such as `2026-03-07T09:30:00`."""
    return f"replace(left(CAST({timestamp} AS STRING), 19), ' ', 'T')"


def publish_date_prefix(text: str) -> str:
    """Extract the date part of an ISO timestamp as a string, without time zone conversion."""
    return f"left({text}, 10)"


def days_between(start: str, end: str) -> str:
    """Return the time between two timestamps in fractional days of 86,400 seconds."""
    return f"(CAST({end} - {start} AS BIGINT) / 86400)"
