"""Size checks for data that is expected to be small: registries and tables with one row per state, base or day.

Everything the library broadcasts or collects to the driver goes through one of these functions. Each checks
the actual size first, so a table that has grown larger than expected falls back to a shuffle join.
"""

import math
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from muster.operators.joins import lookup_join

MAX_ROWS_CONF_KEY = "spark.muster.small.maxRows"
DEFAULT_MAX_ROWS = 50_000
MAX_BYTES = 32 << 20
MAX_PRUNING_VALUES = 1_000
MAX_COLLECTED_ROWS = 200_000
BATCH_ROWS = 20_000


def materialize_if_small(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a local relation if it is small, otherwise return it unchanged."""
    table = _collect_if_small(rows)
    return rows if table is None else _held(table, rows)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` with a broadcast hint if it is small, otherwise return it unchanged.

    The size is checked before the join is planned. Adaptive query execution would also detect a small side,
    but only after the large side had been written to the shuffle.
    """
    table = _collect_if_small(rows)
    return rows if table is None else broadcast(_held(table, rows))


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, prune_on: str, is_bucketed: bool = False
) -> DataFrame:
    """Inner join ``rows`` to ``keys_df`` on their common columns, appending the other columns of ``keys_df``.

    If ``keys_df`` is small, it is broadcast and its ``prune_on`` values are also applied as a literal filter.
    The filter is pushed down to the scan, which skips the partitions and row groups of all other dates or runs.
    If there are too many values to list, a min/max range is used instead. Rows that are bucketed by the join keys
    are never shuffled.
    """
    join_keys = [name for name in keys_df.columns if name in rows.columns]
    columns = list(dict.fromkeys([*rows.columns, *keys_df.columns]))
    table = _collect_if_small(keys_df)
    if table is None:
        return (
            rows.join(keys_df, join_keys)
            if is_bucketed
            else lookup_join(rows, keys_df, join_keys, "inner")
        ).select(columns)
    values = table[prune_on].drop_null().unique().to_pylist()
    if len(values) <= MAX_PRUNING_VALUES:
        rows = rows.where(col(prune_on).isin(sorted(values)))
    else:
        rows = rows.where(col(prune_on).between(min(values), max(values)))
    return rows.join(broadcast(_held(table, keys_df)), join_keys).select(columns)


def collect_small(rows: DataFrame, description: str) -> list[dict]:
    """Collect rows needed to build a plan, such as a registry, as dicts. Raise ValueError if they exceed the limits."""
    table = _collect_within_limit(rows, MAX_COLLECTED_ROWS)
    if table is None:
        raise ValueError(
            f"expected at most {MAX_COLLECTED_ROWS} {description}, of {MAX_BYTES >> 20} MB in all"
        )
    return table.to_pylist()


def collect_in_batches(rows: DataFrame, key: Sequence[str]) -> Iterator[list[dict]]:
    """Collect any number of rows, such as days to process, in batches ordered by a unique, non-null ``key``."""
    batch_size = min(BATCH_ROWS, MAX_COLLECTED_ROWS)
    remaining = rows
    while batch := collect_small(
        remaining.orderBy(*key).limit(batch_size), "rows in a batch"
    ):
        last_key = struct(*(lit(batch[-1][name]).alias(name) for name in key))
        yield batch
        if len(batch) < batch_size:
            return
        remaining = rows.where(struct(*key) > last_key)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from driver-side rows via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _collect_if_small(rows: DataFrame) -> pa.Table | None:
    return _collect_within_limit(
        rows, int(rows.sparkSession.conf.get(MAX_ROWS_CONF_KEY, str(DEFAULT_MAX_ROWS)))
    )


def _collect_within_limit(rows: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``rows``, or return None without fetching all the data if it exceeds the row or byte limit.

    The n-th row is fetched only if its size is at most 1/n of a byte budget, chosen so that these fractions sum to
    less than :data:`MAX_BYTES`. For a larger row, only its size is fetched. A single job is therefore almost always
    enough to both measure and collect the data.
    """
    byte_budget = int(MAX_BYTES / (1 + math.log(max_rows + 1)))
    limited = rows.limit(max_rows + 1)
    with_sizes = limited.selectExpr(
        "struct(*) AS row", "octet_length(to_json(struct(*))) AS bytes"
    )
    payload_expr = f"if(bytes * (monotonically_increasing_id() + 1) <= {byte_budget}, array(row), array())"
    sizes, payloads = with_sizes.selectExpr("bytes", payload_expr).toArrow().columns
    if len(sizes) > max_rows or sizes.to_numpy().sum(dtype="int64") > MAX_BYTES:
        return None
    fetched = payloads.combine_chunks().flatten()
    return (
        pa.Table.from_struct_array(fetched)
        if len(fetched) == len(sizes)
        else limited.toArrow()
    )


def _held(table: pa.Table, source_df: DataFrame) -> DataFrame:
    return source_df.sparkSession.createDataFrame(table, source_df.schema)
