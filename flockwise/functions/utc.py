"""Timestamp truncation in UTC, independent of the session time zone."""

from __future__ import annotations


def utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_seconds(floor(unix_seconds({timestamp}) / 3600) * 3600)"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def utc_week(timestamp: str) -> str:
    """Return the start date (Monday) of a timestamp's UTC week."""
    return f"trunc({utc_day(timestamp)}, 'week')"
