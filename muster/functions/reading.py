"""Strict parsers that convert text to typed values, returning null for malformed input.

Spark's casts are more lenient (``'2026'`` is a date, ``'yes'`` a boolean), which would turn typos into
plausible values, so each parser validates the format first. None depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, when

from muster.functions.text import Text, first_match, trim

_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_DATE_TIME = rf"{_DATE}[ T]{_TIME}(?:\.\d+)?"
_ZONE = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d{1,3})?"


def _match_format(text: Text, pattern: str) -> Column:
    return first_match(trim(text), rf"^(?:{pattern})\z")


def read_integer(text: Text) -> Column:
    """Parse digits with an optional sign as a 64-bit integer."""
    return _match_format(text, r"[+-]?\d+").try_cast("bigint")


def read_rounded(text: Text) -> Column:
    """Parse a decimal number and round it half away from zero, so that ``'7.0'`` becomes the integer 7."""
    return _match_format(text, _DECIMAL).try_cast("decimal(38,0)").try_cast("bigint")


def read_boolean(text: Text) -> Column:
    """Parse exactly ``true`` or ``false``, case-insensitively."""
    return first_match(text, r"(?i)^(?:true|false)\z").try_cast("boolean")


def read_date(text: Text) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date."""
    return _match_format(text, _DATE).try_cast("date")


def read_time(text: Text) -> Column:
    """Validate an ``HH:mm:ss`` time and return it as a string."""
    return _match_format(text, _TIME)


def read_timestamp(text: Text) -> Column:
    """Parse a date with optional time, fractional seconds and offset. The offset defaults to UTC."""
    text = trim(text)
    with_zone = (
        when(text.rlike(rf"^{_DATE_TIME}\z"), concat(text, lit("Z")))
        .when(text.rlike(rf"^{_DATE_TIME}{_ZONE}\z"), text)
        .when(text.rlike(rf"^{_DATE}\z"), concat(text, lit("T00:00:00Z")))
    )
    return with_zone.try_cast("timestamp_ltz")


def read_plain_timestamp(text: Text) -> Column:
    """Parse exactly ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp."""
    return concat(_match_format(text, f"{_DATE} {_TIME}"), lit("Z")).try_cast(
        "timestamp_ltz"
    )


def read_wall_clock(text: Text) -> Column:
    """Parse a local timestamp as ``timestamp_ntz``. An offset is allowed but ignored."""
    return first_match(
        trim(text), rf"^(?:{_DATE_TIME}(?={_ZONE}?\z)|{_DATE}\z)"
    ).try_cast("timestamp_ntz")
