"""Parse free-text tracker cells into an optional verdict, links and a note."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    split,
    struct,
    transform,
    upper,
    when,
)

from muster.functions.text import (
    SPACE,
    Text,
    empty_as_null,
    first_match,
    replace_invisible_chars,
    tidy,
    trim,
)

VERDICTS = ("YES", "NO", "N/A", "NA", "PARTIAL", "UNCLEAR", "TBD")

# A verdict must be followed by a separator or the end of the text, so that "No data yet" does not match.
_VERDICT_PATTERN = rf"(?i)^(?:{'|'.join(VERDICTS)})(?={SPACE}*+(?:[-–—:(]|\z))"
_URL_PATTERN = r"https?://\S+"

# Sentence punctuation to strip from the end of a URL, and separators between a label and its URL.
_URL_TRAILING_CHARS = ").,;”"
_LABEL_SEPARATORS = ":-–—"


def clean_cell_text(cell: Text) -> Column:
    """Strip invisible characters and surrounding whitespace; return null if the result is empty."""
    return tidy(replace_invisible_chars(cell))


def verdict(text: Text) -> Column:
    """Extract the cell's leading verdict in uppercase."""
    return upper(first_match(text, _VERDICT_PATTERN))


def links(text: Column) -> Column:
    """Extract the first URL from each line that has one, using the rest of the line as its label."""

    def parse_link(line: Column) -> Column:
        label = tidy(
            rtrim(trim(regexp_replace(line, _URL_PATTERN, "")), lit(_LABEL_SEPARATORS))
        )
        url = rtrim(regexp_extract(line, _URL_PATTERN, 0), lit(_URL_TRAILING_CHARS))
        return struct(label.alias("link_label"), url.alias("url"))

    url_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_URL_PATTERN))
    return when(text.contains("://"), transform(url_lines, parse_link)).otherwise(
        array()
    )


def note(text: Text) -> Column:
    """Concatenate the non-blank lines that contain no URL; return null if there are none."""
    lines = transform(
        F.filter(split(text, "\n"), lambda line: ~line.rlike(_URL_PATTERN)), trim
    )
    return empty_as_null(array_join(array_remove(lines, ""), " | "))
