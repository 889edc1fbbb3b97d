"""Joins for heavily skewed keys, such as a placeholder email or a frequently referenced record."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64

NUM_SALTS = 64


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table of any size with one row per join key, splitting skewed keys across tasks.

    Adaptive query execution (AQE) splits a skewed partition only when both sides come directly from a shuffle and
    nothing downstream relies on that partitioning. A table that was just aggregated by the join key violates the
    first condition, and a later grouping by that key violates the second. Also joining on a hash of the key
    restores both.
    """
    key_hash = xxhash64(*on)
    joined = df.withColumn("_key", key_hash).join(
        lookup_df.withColumn("_key", key_hash), ["_key", *on], how
    )
    return joined.drop("_key")


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], spread_by: str
) -> DataFrame:
    """Run a salted left :func:`lookup_join` for tables where every key matches many rows, such as bulk loads.

    Each key is spread over :data:`NUM_SALTS` partitions by hashing the ``spread_by`` column of ``df``. The lookup
    table is replicated once per salt, which is cheap because it has far fewer keys than ``df`` has rows.
    """
    salted = df.withColumn("_salt", pmod(F.hash(spread_by), NUM_SALTS))
    replicated = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALTS - 1)))
    )
    return lookup_join(salted, replicated, [*on, "_salt"]).drop("_salt")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
