"""Column functions for cleaning manually entered text and deriving identifiers from it."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    coalesce,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
)

Text = Column | str

# Every character with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)
SPACE = r"\p{IsWhite_Space}"

# No-break, narrow no-break and zero-width spaces and the byte order mark, which get pasted into spreadsheets.
INVISIBLE_CHARS = r"[\x{00A0}\x{202F}\x{200B}\x{FEFF}]"


def trim(text: Text) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def empty_as_null(text: Text) -> Column:
    """Convert empty strings to null and leave other values unchanged."""
    # Inside a lambda or conditional branch, nullif evaluates its argument twice, and nested calls multiply the cost.
    return get(array_remove(array(text), ""), 0)


def tidy(text: Text) -> Column:
    """Trim whitespace and convert blank strings to null."""
    return empty_as_null(trim(text))


def collapse_whitespace(text: Text) -> Column:
    """Trim the text and collapse consecutive whitespace into a single space."""
    return F.trim(regexp_replace(text, f"{SPACE}+", " "))


def replace_invisible_chars(text: Text) -> Column:
    """Replace invisible characters with regular spaces."""
    return regexp_replace(text, INVISIBLE_CHARS, " ")


def first_match(text: Text, pattern: str) -> Column:
    """Return the first regex match, or null if there is none."""
    return empty_as_null(regexp_extract(text, pattern, 0))


def all_matches(text: Text, pattern: str, group: int = 0) -> Column:
    """Return the given capture group from every regex match, in order."""
    return regexp_extract_all(text, lit(pattern), group)


def remove_first_match(text: Text, pattern: str) -> Column:
    """Remove only the first regex match from the text."""
    return regexp_replace(text, f"(?:{pattern})(?<rest>(?s:.*+))", "${rest}")


def slugify(text: Text, separator: str) -> Column:
    """Lowercase the text, replacing each run of characters other than ASCII letters and digits with ``separator``."""
    return lower(regexp_replace(text, "[^A-Za-z0-9]+", separator))


def identifier(name: Text) -> Column:
    """Sanitize a table or column name: ``"2nd Contact?"`` becomes ``_2nd_contact``."""
    snake_case_name = btrim(regexp_replace(lower(name), "[^a-z0-9]+", "_"), lit("_"))
    return coalesce(
        empty_as_null(regexp_replace(snake_case_name, "^(?=[0-9])", "_")),
        lit("_unnamed"),
    )


def as_text(value: Column) -> Column:
    """Cast a value to a string for an extract, replacing null with an empty string."""
    return coalesce(value.cast("string"), lit(""))
