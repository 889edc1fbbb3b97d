"""Identity matching across systems. A person is keyed by state and normalized email."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, substring

from muster.functions.text import Text, empty_as_null, first_match, tidy, trim

PERSON_KEY = ["state", "email"]
PHONE_DIGITS = 10


def norm_email(email: Text) -> Column:
    """Trim and lowercase an email address; return null if it is blank."""
    return empty_as_null(lower(trim(email)))


def norm_phone(phone: Text) -> Column:
    """Keep the last ten digits, dropping punctuation and the country code; return null if there are no digits."""
    return empty_as_null(phone_suffix(regexp_replace(phone, "[^0-9]+", "")))


def phone_suffix(phone: Text) -> Column:
    """Return the last ten characters, including punctuation, as legacy consumers expect."""
    return substring(phone, -PHONE_DIGITS, PHONE_DIGITS)


def given_name(full_name: Text) -> Column:
    """Return the first word of a trimmed name."""
    return first_match(full_name, r"^\S+")


def family_name(full_name: Text) -> Column:
    """Return everything after the first word of a trimmed name, or null for a one-word name."""
    return tidy(regexp_replace(full_name, r"^\S+", ""))
