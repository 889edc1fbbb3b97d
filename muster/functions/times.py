"""Derive dates, hours and labels from timestamps, independently of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    convert_timezone,
    date_format,
    expr,
    hour,
    lit,
    make_timestamp_ntz,
    minute,
    pmod,
    timestamp_add,
    timestamp_seconds,
    to_date,
    unix_seconds,
)

from muster.program import OFFICE_TIMEZONE

Instant = Column | str


def _to_utc_ntz(instant: Instant) -> Column:
    return timestamp_add(
        "SECOND", unix_seconds(instant), expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def _to_office_ntz(instant: Instant) -> Column:
    return convert_timezone(lit("UTC"), lit(OFFICE_TIMEZONE), _to_utc_ntz(instant))


def utc_date(instant: Instant) -> Column:
    """Return the timestamp's date in UTC."""
    return to_date(_to_utc_ntz(instant))


def utc_hour(instant: Instant) -> Column:
    """Truncate the timestamp to the hour in UTC."""
    epoch_seconds = unix_seconds(instant)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, 3600))


def office_date(instant: Instant) -> Column:
    """Return the timestamp's date in the office time zone."""
    return to_date(_to_office_ntz(instant))


def office_label(instant: Instant) -> Column:
    """The time in the office's zone, written like ``2026-10-05 07:30 PM``."""
    local_ts = _to_office_ntz(instant)
    # Formatting uses the session time zone, where a DST transition could shift the hour, so format
    # the time of day on a fixed date with no transition.
    time_of_day = make_timestamp_ntz(
        *map(lit, (2001, 1, 10)), hour(local_ts), minute(local_ts), lit(0)
    )
    return concat(
        to_date(local_ts).cast("string"), date_format(time_of_day, " hh:mm a")
    )
