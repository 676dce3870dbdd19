"""The nightly batch schedule."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

# The file date that jobs process by default.
DEFAULT_FILE_DATE = date(2024, 3, 1)

# Files are loaded at this time on the day after their file date.
RUN_AT = time(0, 47)


def run_time_for(file_date: date) -> datetime:
    """Return a file date's run timestamp. It ignores the clock, so reruns are deterministic."""
    return datetime.combine(file_date + timedelta(days=1), RUN_AT)
