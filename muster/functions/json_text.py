"""Parse JSON with an unknown schema while preserving types and numeric literals.

``from_json`` into a map of strings cannot distinguish ``7`` from ``"7"`` and rewrites ``1.50`` as ``1.5``. To avoid
this, a first pass *tags* every scalar: the string ``"abc"`` becomes ``"|abc"`` and the number ``1.50`` becomes
``"1.50|"``. In this module, a **value** is a column of tagged text whose first or last character identifies its type.

    fields = parse_members("payload")
    text(get_member(fields, F.lit("Zip")))

JSON that is null, malformed or not of the requested type yields no members and no items.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    get_json_object,
    lit,
    ltrim,
    map_contains_key,
    map_entries,
    map_filter,
    map_keys,
    regexp_replace,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from muster.functions.binding import let
from muster.functions.text import Text

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_TYPES = ("array", "boolean", "number", "object", "string")

_TAG = "|"
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# Skip numbers after a backslash or before a colon, since quoting them could make a malformed document valid.
_SCALAR = rf'"({_STRING_CONTENT})"|(?<!\\)({_NUMBER})(?!\s*+:)'
_TAGGED_SCALAR = rf'"([^|"]++)\|"|(")\|({_STRING_CONTENT}")'


def declared(document: Text, schema: str) -> Column:
    """Parse an object with a known schema into a struct. A type mismatch nulls only the affected field."""
    return from_json(_valid_json_or_null(document), schema, STRICT_JSON_OPTIONS)


def parse(document: Text) -> Column:
    """Convert a JSON object or array to a tagged value."""
    return _tag_scalars(ltrim(_valid_json_or_null(document), lit(" \t\r\n")))


def parse_members(document: Text) -> Column:
    """Return the :func:`members` of a JSON document, parsing it only once.

    The document is wrapped in an array, followed by a sentinel object whose untagged key it cannot forge. The sentinel
    is parsed as the second element only if the document is exactly one JSON value.
    """
    wrapped = concat(
        lit('{"listed":['), _tag_scalars(document), lit(',{"seal":null}]}')
    )
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "fault"}

    def unwrap_if_valid(parsed: Column) -> Column:
        return when(
            parsed.fault.isNull() & map_contains_key(get(parsed.listed, 1), "seal"),
            parsed.listed[0],
        )

    return let(
        from_json(wrapped, "listed array<map<string,string>>, fault string", options),
        unwrap_if_valid,
    )


def members(value: Text) -> Column:
    """Parse an object into a map of members, for use with :func:`get_member`, :func:`name` and :func:`names`."""
    return from_json(value, "map<string,string>", STRICT_JSON_OPTIONS)


def items(value: Column) -> Column:
    """Return the elements of a JSON array as tagged values."""
    return when(
        value.startswith("["), from_json(value, "array<string>", STRICT_JSON_OPTIONS)
    )


def get_member(obj: Text, member_name: Column) -> Column:
    """Look up a member's value by exact name; return null if it is missing or null."""
    return try_element_at(obj, from_string(member_name))


def name(key: Text) -> Column:
    """Strip the tag from a :func:`members` key to get the member name."""
    return substr(key, lit(2))


def names(obj: Text) -> Column:
    """Return the distinct member names in document order, or an empty array if there are none."""
    return coalesce(transform(array_distinct(map_keys(obj)), name), array())


def get_entries(obj: Text) -> Column:
    """Return the members as an array of (``name``, ``value``) structs, keeping the first of any duplicate names."""
    return transform(
        names(obj),
        lambda key: struct(key.alias("name"), get_member(obj, key).alias("value")),
    )


def update_members(obj: Column, updates: Column) -> Column:
    """Upsert members from a name-to-value map and return compact JSON. A null value deletes the member."""
    unchanged = let(
        obj,
        lambda old: F.filter(
            get_entries(old), lambda e: ~map_contains_key(updates, e["name"])
        ),
    )
    upserts = map_entries(map_filter(updates, lambda _, value: value.isNotNull()))
    merged = concat(
        unchanged, upserts.cast("array<struct<name: string, value: string>>")
    )
    return concat(
        lit("{"), concat_ws(",", transform(merged, _serialize_entry)), lit("}")
    )


def from_string(content: Column) -> Column:
    """Convert a plain string to a tagged value."""
    return concat(lit(_TAG), content)


def kind(value: Column) -> Column:
    """Return the value's type, one of :data:`JSON_TYPES`."""
    return (
        when(value.startswith(_TAG), "string")
        .when(value.endswith(_TAG), "number")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .when(value.isNotNull(), "boolean")
    )


def string(value: Column) -> Column:
    """Return a string's content, or null for any other type."""
    return when(value.startswith(_TAG), substr(value, lit(2)))


def number(value: Column) -> Column:
    """Return a number's original text, or null for any other type."""
    return when(
        value.endswith(_TAG) & ~value.startswith(_TAG), substring_index(value, _TAG, 1)
    )


def boolean(value: Column) -> Column:
    """Return a JSON boolean as a Spark boolean, or null for any other type."""
    return when(value.isin("true", "false"), value == "true")


def scalar_text(value: Column) -> Column:
    """Like :func:`text`, but return null for arrays and objects."""
    return string(value).when(~_is_nested(value), substring_index(value, _TAG, 1))


def text(value: Column) -> Column:
    """Return a string's content, or any other value as compact JSON with its numeric literals preserved."""
    return scalar_text(value).otherwise(_serialize_nested(value))


def _serialize_entry(entry: Column) -> Column:
    value = entry["value"]
    encoded = when(value.startswith(_TAG), _quote(string(value))).otherwise(text(value))
    return concat(_quote(entry["name"]), lit(":"), coalesce(encoded, lit("null")))


def _tag_scalars(document: Text) -> Column:
    return regexp_replace(document, _SCALAR, '"$2|$1"')


def _valid_json_or_null(document: Text) -> Column:
    """Return the document if it is exactly one valid JSON value, otherwise null.

    Spark's parsers ignore anything after the first value, so the document is wrapped in an array, followed by its own
    hash as a sentinel that it cannot forge. The sentinel is parsed as the second element only if the document is valid.
    """
    document = col(document) if isinstance(document, str) else document
    sentinel = xxhash64(document).cast("string")
    wrapped = concat(lit("["), document, lit(","), sentinel, lit("]"))
    return when(get_json_object(wrapped, "$[1]") == sentinel, document)


def _is_nested(value: Column) -> Column:
    return value.startswith("[") | value.startswith("{")


def _quote(content: Column) -> Column:
    return btrim(to_json(array(content)), lit("[]"))


def _serialize_nested(value: Column) -> Column:
    untagged = regexp_replace(value, _TAGGED_SCALAR, "$1$2$3")
    # Spark returns nested values with emoji escaped as surrogate pairs. Restore them by parsing the text as a
    # JSON string, first escaping all other backslashes and quotes so that they are preserved.
    escaped = regexp_replace(untagged, r'"|\\(\\)|\\(?!uD[89A-F])', r"\\$0$1")
    restored = get_json_object(concat(lit('"'), escaped, lit('"')), "$")
    return when(value.contains(r"\uD"), restored).otherwise(untagged)
