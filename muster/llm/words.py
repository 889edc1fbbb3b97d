"""Column expressions that split text into words and lines. Words are delimited by ASCII whitespace."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    get,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    split,
    when,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
SHINGLE_WORDS = 5


def whole_text(text: Column | str = "text") -> Column:
    """Return the text, converting null to an empty string and malformed UTF-8 to replacement characters."""
    return coalesce(make_valid_utf8(text), lit(""))


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(r"\S+"), 0)


def split_lines(text: Column) -> Column:
    return split(text, "\n")


def has_word(text: Column) -> Column:
    return text.rlike(r"\S")


def indices(count: Column) -> Column:
    """Return an array of the integers in ``[0, count)``."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def shingle_at(
    words: Column, start: Column, width: int = SHINGLE_WORDS
) -> list[Column]:
    """Return the ``width`` words starting at index ``start``, padded with nulls past the end of the text."""
    return [get(words, start + offset if offset else start) for offset in range(width)]
