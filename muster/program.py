"""Volunteer program constants shared by several jobs.

The library never derives the current date from the system clock. Every function that needs a date
takes it as an argument, so a rerun or a backfill produces the same result as the original run.
"""

from datetime import date

RUN_DATE = date(2026, 10, 20)
"""Default run date. Shifts on or after it are upcoming, and staleness is measured relative to it."""

CYCLE_START = date(2025, 12, 1)
"""People who joined on or after this UTC date were recruited in the current election cycle."""

OFFICE_TIMEZONE = "America/New_York"
"""Time zone that staff use for session times and tracker dates."""
