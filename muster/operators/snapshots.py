"""Operators on dated snapshots, where each partition (a state, base or board) has its own snapshot dates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc_nulls_last,
    lag,
    lead,
    lit,
    row_number,
    when,
    xxhash64,
)

from muster.operators.small import filter_by_keys


def get_latest_snapshot(
    df: DataFrame,
    partition_cols: Sequence[str],
    version_col: str = "as_of_date",
    index: DataFrame | None = None,
) -> DataFrame:
    """Return the rows at each partition's maximum ``version_col``, so one that missed a run keeps its last snapshot.

    If given, ``index`` is used to find the latest versions without scanning ``df``. It must have the same
    partitions, versions and dates as ``df``.
    """
    if index is None or index is df:
        return filter_by_keys(
            df,
            df.groupBy(*partition_cols).agg(F.max(version_col).alias(version_col)),
            prune_on=version_col,
        )
    latest_df = index.withColumn(
        "_latest", F.max(version_col).over(Window.partitionBy(*partition_cols))
    ).where(f"{version_col} = _latest")
    return filter_by_keys(
        df,
        latest_df.select(
            *dict.fromkeys([*partition_cols, version_col, "as_of_date"])
        ).distinct(),
        "as_of_date",
    )


def top_row_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_cols`` descending with nulls last.

    Spark runs a rank-one filter as a window group limit on both sides of the shuffle, so each task emits
    one row per key regardless of skew. The leading hash gives the sorts a fixed-width prefix, which
    is much cheaper to compare than keys with a common prefix.
    """
    window = Window.partitionBy(xxhash64(*key_cols), *key_cols).orderBy(
        *map(desc_nulls_last, order_cols)
    )
    return (
        df.withColumn("_rank", row_number().over(window))
        .where("_rank = 1")
        .drop("_rank")
    )


def deduplicate_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep one row per key, assuming that rows with the same key are exact duplicates.

    Unlike ``distinct``, this lets Spark prune unused columns before the shuffle.
    """
    return top_row_per_key(df, key_cols, key_cols[:1])


def build_snapshot_calendar(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Return each partition's snapshot dates with a 1-based ``day_no``, ``previous_date`` and ``next_date``."""
    window = Window.partitionBy(*partition_cols).orderBy("as_of_date")
    return (
        df.select(*partition_cols, "as_of_date")
        .distinct()
        .withColumns(
            {
                "day_no": row_number().over(window),
                "previous_date": lag("as_of_date").over(window),
                "next_date": lead("as_of_date").over(window),
            }
        )
    )


def with_running_max(
    dates_df: DataFrame,
    events_df: DataFrame,
    partition_cols: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Add to each row of ``dates_df`` the maximum ``value_col`` of its partition's events up to its ``as_of_date``.

    This implements an as-of join without a join: events are aggregated per day and unioned with
    ``dates_df``, then a window computes the running maximum.
    """
    daily_max_df = events_df.groupBy(*partition_cols, "as_of_date").agg(
        F.max(value_col).alias(value_col)
    )
    timeline_df = dates_df.withColumn("_asked", lit(True)).unionByName(
        daily_max_df, allowMissingColumns=True
    )
    window = Window.partitionBy(*partition_cols).orderBy("as_of_date")
    return (
        timeline_df.withColumn(value_col, F.max(value_col).over(window))
        .where("_asked")
        .drop("_asked")
    )


def volume_status(current_count: Column, previous_count: Column) -> Column:
    """Return ``ok`` if there are rows, ``regressed`` if the row count just dropped to zero, otherwise ``empty``."""
    return (
        when(current_count > 0, "ok")
        .when(previous_count > 0, "regressed")
        .otherwise("empty")
    )
