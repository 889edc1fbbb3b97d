"""Compare two versions of a table before one replaces the other."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr, struct


def count_differences(
    old_df: DataFrame,
    new_df: DataFrame,
    key_cols: Sequence[str],
    compare_cols: Sequence[str],
    per: Sequence[str] = (),
) -> DataFrame:
    """Count matched, old-only and new-only keys, and the matched rows that differ in each of ``compare_cols``.

    Both inputs must be unique on ``key_cols``. Counts are grouped by ``per``, a subset of the key columns.
    Value comparisons are null-safe.
    """
    joined = old_df.select(*key_cols, struct(*compare_cols).alias("old")).join(
        new_df.select(*key_cols, struct(*compare_cols).alias("new")),
        list(key_cols),
        "full",
    )
    is_matched = "old IS NOT NULL AND new IS NOT NULL"
    conditions = {
        "matched": is_matched,
        "only_old": "new IS NULL",
        "only_new": "old IS NULL",
        **{
            f"changed_{name}": f"{is_matched} AND old.`{name}` IS DISTINCT FROM new.`{name}`"
            for name in compare_cols
        },
    }
    return joined.groupBy(*per).agg(
        *(count_if(expr(cond)).alias(name) for name, cond in conditions.items())
    )
