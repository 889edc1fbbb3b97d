"""An optimization barrier that prevents Spark from duplicating expensive work."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, struct


def fence(rows: DataFrame, passing: Collection[str] = ()) -> DataFrame:
    """Return ``rows`` unchanged, behind a barrier that blocks predicate pushdown and column pruning.

    Both optimizations usually help, but they can duplicate work. Pushing down a filter on a parsed column
    repeats the parsing expression, and two consumers of one aggregate each get their own pruned copy of it,
    including the scan and shuffle. Behind the barrier the subplans are identical, so the shuffle is written
    once and read twice.

    The columns in ``passing`` bypass the barrier, so downstream filters on them are still pushed down to the scan.
    """
    if not passing:
        return rows.select(inline(array(struct("*"))))
    barrier_cols = [name for name in rows.columns if name not in passing]
    return rows.select(*passing, inline(array(struct(*barrier_cols)))).select(
        rows.columns
    )
