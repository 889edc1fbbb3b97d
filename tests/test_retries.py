"""Tests that results remain correct when Spark tasks fail partway through and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, spark_partition_id

from muster.operators.numbering import (
    number_sorted_partitions,
    range_partition_and_sort,
)
from tests.builders import make_date, rows, settings

NUM_ROWS = 2_000


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it has emitted all of its rows."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(yield_then_fail_once, df.schema)


@pytest.fixture
def accounts(spark) -> DataFrame:
    ids_df = spark.range(0, NUM_ROWS, numPartitions=4)
    return ids_df.select(
        lit(make_date(20)).alias("as_of_date"),
        expr("if(id % 3 = 0, 'OH', 'PA') AS state"),
        "id",
    )


def test_row_numbers_have_no_gaps_or_duplicates_after_retry(spark, accounts):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = number_sorted_partitions(
            fail_first_task_attempt(range_partition_and_sort(accounts, ["id"])),
            spark_partition_id(),
        )
    assert rows(numbered_df, "row_no", "id") == [(i + 1, i) for i in range(NUM_ROWS)]


@pytest.mark.parametrize(
    "rebalance", [True, False], ids=["while shuffling", "while writing"]
)
def test_writes_each_row_exactly_once_after_retry(accounts, warehouse, rebalance):
    table = warehouse.table(
        "accounts", accounts.schema, ["as_of_date", "state"], rebalance
    )
    table.replace_partitions(fail_first_task_attempt(accounts))
    assert rows(table.read(), "id") == list(range(NUM_ROWS))
