"""Synthetic documents, plus edge-case rows and columns that every operator must handle."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from muster.operators.small import create_local_df

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
PASSTHROUGH_COLUMNS = "row key doc line lines words site removed lane rank bucket weight count node component rows a.b".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate ten-word sentences from a vocabulary large enough that no 5-gram repeats by chance."""
    rng = random.Random(seed)
    return " ".join(
        f"w{rng.randrange(10**6)}" + "." * (n % 10 == 9) for n in range(n_words)
    )


EDGE_CASE_ROWS = [
    (901, None, "a"),
    (902, "", "a"),
    (903, " \t\n\x0b\x0c\r", None),
    (None, generate_text(904, 20), "b"),
    (None, None, None),
    *[(905, generate_text(905, 20), "b")] * 2,
    (906, generate_text(906, 20), "a"),
    (906, generate_text(907, 20), "b"),
    (-908, "É\N{NO-BREAK SPACE}é 😀\x00 \x1cx", ""),
    (909, generate_text(909, 40_000), "a"),
]


def documents(spark: SparkSession, input_rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, source])`` tuples."""
    full_rows = [
        (doc_id, text, None, *(source or ["a"]), text and len(text) or None)
        for doc_id, text, *source in input_rows
    ]
    return create_local_df(
        spark,
        full_rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )


def add_passthrough_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add :data:`PASSTHROUGH_COLUMNS`, plus columns whose names collide with the operator's output columns."""
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in [*PASSTHROUGH_COLUMNS, *output_columns]),
    )


def collect_and_check_passthrough(result_df: DataFrame) -> list[dict]:
    """Collect the rows, asserting that column names are unique and passthrough values are unchanged.

    The input must come from :func:`add_passthrough_columns`. The returned rows omit :data:`PASSTHROUGH_COLUMNS`.
    """
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    result_rows = result_df.toArrow().to_pylist()
    assert all(
        row.pop(name) == "mine" for row in result_rows for name in PASSTHROUGH_COLUMNS
    )
    return result_rows


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def split_lowercase_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().lower().split()]
