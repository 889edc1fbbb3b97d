"""Parse CSV documents stored in a column, each with its own header.

Spark's CSV reader expects files that share a header and ``from_csv`` expects one record with a fixed column order.
Portal pages fit neither, so they are split with regular expressions. Every quantifier is possessive, so
matching takes linear time and constant stack space regardless of page or field length.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat,
    get,
    lit,
    nullifzero,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    transform,
    when,
)

from muster.functions.binding import let
from muster.functions.text import Text, all_matches, first_match

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_ROW = rf"(?!\z)({_FIELD}(?:,{_FIELD})*+)(?:\r?\n)?+"
TERMINATED_ROW = rf"{_FIELD}(?:,{_FIELD})*+\r?\n"


def parse_header(document: Text) -> Column:
    """Return the column names, or null if the document has no records."""
    return transform(_split_raw_fields(first_match(document, _RECORD)), _unquote)


def records(document: Text) -> Column:
    """Return the raw records after the header, skipping empty lines and preserving quoted line breaks."""
    return F.filter(all_matches(document, _RECORD), lambda _, index: index > 0)


def rows(document: Text) -> Column:
    """Parse each row of a sheet into an array of values. Empty lines are kept to preserve row numbers."""
    return transform(
        all_matches(document, _ROW, 1),
        lambda row: transform(_split_raw_fields(row), _unquote),
    )


def find_column_index(header: Text, name: Column) -> Column:
    """Return the zero-based index of the last occurrence of ``name`` in the header, or null if absent."""
    return size(header) - nullifzero(array_position(reverse(header), name)).cast("int")


def positions(header: Text, column_names: Sequence[str]) -> Column:
    """Return the header index of each requested column, using :func:`find_column_index`."""
    return transform(
        lit(list(column_names)), lambda name: find_column_index(header, name)
    )


def extract_fields(record: Column, indices: Text) -> Column:
    """Extract the record's values at the given indices, with null where the record is too short."""
    selected = let(
        _split_raw_fields(record),
        lambda raw: transform(indices, lambda index: get(raw, index)),
    )
    return transform(selected, _unquote)


def _split_raw_fields(record: Column) -> Column:
    quote_aware = all_matches(concat(lit(","), record), f",({_FIELD})", 1)
    return when(record.contains('"'), quote_aware).otherwise(split(record, ","))


def _unquote(field: Column) -> Column:
    content = replace(
        regexp_replace(field, f'^"({_QUOTED_CONTENT})"?', "$1"), lit('""'), lit('"')
    )
    return when(field.startswith('"'), content).otherwise(field)
