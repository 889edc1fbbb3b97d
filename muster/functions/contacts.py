"""Extract contact details from free text and mask them for shared reports."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_replace,
    rpad,
    split,
    substring,
    transform,
    when,
)

from muster.functions.text import (
    SPACE,
    Text,
    remove_first_match,
    first_match,
    collapse_whitespace,
)

_WORD_CHARS = r"\p{L}\p{N}_"

# An email can only start at the beginning of a run of local-part characters, or where the previous match ended.
# Anchoring it there keeps matching linear on notes that contain one very long word.
_EMAIL_LOCAL_PART = rf"(?:\G|(?<![{_WORD_CHARS}.+-]))[{_WORD_CHARS}.+-]++@"

EMAIL_PATTERN = (
    rf"{_EMAIL_LOCAL_PART}[{_WORD_CHARS}-]++\.[{_WORD_CHARS}.-]*[{_WORD_CHARS}]"
)
PHONE_PATTERN = rf"\+?\p{{Nd}}[\p{{Nd}}\-.(){SPACE}]{{8,}}\p{{Nd}}"
LOOSE_EMAIL_PATTERN = rf"{_EMAIL_LOCAL_PART}[{_WORD_CHARS}.-]++"


def split_email(notes: Column) -> tuple[Column, Column]:
    """Return the first email address and the notes with it removed."""
    has_at_sign = notes.contains("@")
    remainder = when(has_at_sign, remove_first_match(notes, EMAIL_PATTERN)).otherwise(
        notes
    )
    return when(has_at_sign, first_match(notes, EMAIL_PATTERN)), remainder


def split_phone(notes: Text) -> tuple[Column, Column]:
    """Return the first phone number and the remaining notes. Remove the email first, as it may contain digits."""
    return first_match(notes, PHONE_PATTERN), remove_first_match(notes, PHONE_PATTERN)


def mask_name(name: Text) -> Column:
    """Keep each word's initial and replace the remaining characters with dots."""
    words = split(collapse_whitespace(name), " ")
    masked = transform(
        words, lambda word: rpad(substring(word, 1, 1), length(word), ".")
    )
    return array_join(masked, " ")


def mask_emails(text: Text) -> Column:
    """Mask anything that looks like an email address, keeping only its first two characters."""
    return regexp_replace(text, f"(?=(..)){LOOSE_EMAIL_PATTERN}", "$1***@***")


def mask_phone(phone: Text) -> Column:
    """Mask all but the last two digits."""
    return concat(lit("***"), substring(phone, -2, 2))
