"""Normalizers exposed as SQL functions, so consumers can build join keys that match the roster's."""

from collections.abc import Mapping
from threading import Lock
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.functions import explode, lit

from muster.functions.identity import PHONE_DIGITS
from muster.functions.places import STATE_LABELS
from muster.functions.text import INVISIBLE_CHARS, SPACE, WHITE_SPACE


class SqlFunction(NamedTuple):
    """Definition of a SQL function that takes the string argument ``raw`` and returns a string."""

    description: str
    body: str


SQL_FUNCTIONS = {
    "norm_email": SqlFunction(
        "An email as the roster keys it: trimmed and lower-cased, or null if blank",
        f"nullif(lower(btrim(raw, '{WHITE_SPACE}')), '')",
    ),
    "norm_phone": SqlFunction(
        f"The last {PHONE_DIGITS} digits of a phone number, or null if it has none",
        f"nullif(right(regexp_replace(raw, '[^0-9]+', ''), {PHONE_DIGITS}), '')",
    ),
    "norm_state": SqlFunction(
        "The postal code for a state's name or abbreviation, or null if it is neither",
        f"""try_element_at(
        str_to_map('{STATE_LABELS}'),
        trim(regexp_replace(translate(upper(raw), '.,', ''), r'[{INVISIBLE_CHARS}{SPACE}]+', ' ')))""",
    ),
}

# Synthetic values that together cover every rule of the three functions.
_PROBE_VALUES = [
    "\t Ada@Example.ORG\N{NO-BREAK SPACE}",
    "+1 (555) 010-2030",
    "555",
    " new  york.",
    "d.c.",
    "oh",
    " ",
    None,
]
_registration_lock = Lock()


def register_functions(
    spark: SparkSession, functions: Mapping[str, SqlFunction] = SQL_FUNCTIONS
) -> None:
    """Create or replace ``norm_email``, ``norm_phone`` and ``norm_state`` in the catalog, for every session."""
    with _registration_lock:
        for name, (description, body) in functions.items():
            signature = f"{qualify_function_name(name)}(raw STRING) RETURNS STRING COMMENT {quote_literal(description)}"
            spark.sql(f"CREATE OR REPLACE FUNCTION {signature} RETURN {body}")


def qualify_function_name(name: str) -> str:
    """Qualify a function name with the default database, where sessions start and can call it unqualified."""
    return f"default.{name}"


def matches_definition(spark: SparkSession, name: str, body: str) -> bool:
    """Return whether the catalog function matches ``body`` on probe values that cover all normalization rules."""
    probe_df = spark.range(1).select(explode(lit(_PROBE_VALUES)).alias("raw"))
    return probe_df.where(
        f"{qualify_function_name(name)}(raw) IS DISTINCT FROM {body}"
    ).isEmpty()


def quote_identifier(name: str) -> str:
    """Escape and quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
