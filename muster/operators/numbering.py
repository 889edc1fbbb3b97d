"""Row numbering for groups of any size. A window function would sort each group, or the whole table, in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from muster.operators.small import broadcast_if_small
from muster.session import checkpoint


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    """Sort ``df`` into range partitions of roughly equal size, so a skewed group spans many tasks."""
    return df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    within: Sequence[str] = (),
    name: str = "row_no",
) -> DataFrame:
    """Add 1-based row numbers ordered by ``order_by``, restarting for each group of the non-null ``within`` columns."""
    return number_sorted_partitions(
        range_partition_and_sort(df, [*within, *order_by]),
        spark_partition_id(),
        within,
        name,
    )


def number_sorted_partitions(
    df: DataFrame,
    partition_id: Column,
    within: Sequence[str] = (),
    name: str = "row_no",
) -> DataFrame:
    """Add row numbers to presorted data whose partitions are ordered by ``partition_id`` and each read by one task.

    Rows are numbered within each partition, then offset by their group's row count in preceding partitions.
    The partitions are checkpointed so that the offsets stay consistent with the rows, even if an executor
    is lost between computing and applying them.
    """
    indexed = checkpoint(
        df.withColumns(
            {"_piece": partition_id, "_place": monotonically_increasing_id()}
        )
    )
    preceding = (
        Window.partitionBy(*within)
        .orderBy("_piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        indexed.groupBy(*within, "_piece")
        .agg(count("*").alias("rows"), F.min("_place").alias("first_place"))
        .select(
            *within,
            "_piece",
            (zeroifnull(F.sum("rows").over(preceding)) - col("first_place")).alias(
                "_shift"
            )
        )
    )
    with_offsets = indexed.join(broadcast_if_small(offsets), [*within, "_piece"])
    return with_offsets.select(expr("_place + _shift + 1").alias(name), *df.columns)
