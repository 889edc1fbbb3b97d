"""Parse JSON records into typed cells according to the column plan.

A formula can return an error object in a numeric column. Such a type mismatch makes the whole numeric or boolean
column fall back to string, which preserves every value and prevents aggregations over silently incomplete data.
An unparseable timestamp becomes null without changing the column type.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    expr,
    get,
    inline,
    lit,
    struct,
    when,
    zip_with,
)

from muster.functions import json_text as json
from muster.functions.reading import read_timestamp
from muster.operators.joins import union_by_name
from muster.operators.small import collect_small, create_local_df
from muster.operators.snapshots import deduplicate_by_key
from muster.plans.bases.catalog import Bases, PlannedColumn, PlannedTable, field_values

TypeMismatchCounts = Mapping[tuple[str, str], int]

RECORD_COLUMNS = ("_record_id", "_created_time", "_synced_at")

_ROUTE_SCHEMA = "typed_table string, field_names array<string>, column_names array<string>, types array<string>"


def count_type_mismatches(
    bases: Bases, tables: Sequence[PlannedTable]
) -> TypeMismatchCounts:
    """Count the current values that do not match the planned type, keyed by (typed table, column name)."""
    non_string_tables = [
        replace(table, columns=[c for c in table.columns if c.planned_type != "string"])
        for table in tables
    ]
    return aggregate_type_mismatches(
        _extract_field_values(bases, non_string_tables).withColumn(
            "misfits", _mismatched_columns()
        )
    )


def aggregate_type_mismatches(records: DataFrame) -> TypeMismatchCounts:
    """Compute the same counts as :func:`count_type_mismatches` from records that have a ``misfits`` column."""
    counts = (
        records.select(
            "typed_table", "record_id", explode_outer("misfits").alias("column_name")
        )
        .dropna(subset="column_name")
        .groupBy("typed_table", "column_name")
        .agg(count_distinct("record_id").alias("misfits"))
    )
    return {
        (row["typed_table"], row["column_name"]): row["misfits"]
        for row in collect_small(counts, "columns")
    }


def resolve_column_types(
    tables: Sequence[PlannedTable], misfits: TypeMismatchCounts
) -> list[PlannedTable]:
    """Return the tables with their final types. Non-timestamp columns with mismatches fall back to string."""

    def resolve_column(table: PlannedTable, column: PlannedColumn) -> PlannedColumn:
        needs_fallback = (
            table.typed_table,
            column.column_name,
        ) in misfits and column.planned_type != "timestamp"
        return replace(column, planned_type="string") if needs_fallback else column

    return [
        replace(
            table, columns=[resolve_column(table, column) for column in table.columns]
        )
        for table in tables
    ]


def build_typed_records(bases: Bases, tables: Sequence[PlannedTable]) -> DataFrame:
    """Return the current records of all ``tables`` in a shared schema, with an array of one cell per column.

    Each cell is a struct with one field per type. Only the field matching the column's type is populated.
    """
    cells = _build_cells(lambda type_name, column_type: column_type == type_name)
    return _select_records(bases, tables, col("column_names"), cells)


def build_provisional_records(
    bases: Bases, tables: Sequence[PlannedTable]
) -> DataFrame:
    """Build records like :func:`build_typed_records`, before string fallbacks have been resolved.

    Every cell also populates its string field, and ``misfits`` lists the columns whose value does not match the
    planned type. This allows one pass over the payloads to both resolve the types and populate the tables.
    """
    cells = _build_cells(
        lambda type_name, column_type: (
            lit(True) if type_name == "string" else column_type == type_name
        )
    )
    return _select_records(bases, tables, cells, _mismatched_columns().alias("misfits"))


def wide_table(records: DataFrame, table: PlannedTable) -> DataFrame:
    """Select one table's rows from :func:`build_provisional_records` and expand each cell into a column."""
    cell_exprs = (
        f"cells[{i}].{c.planned_type}_value AS `{c.column_name}`"
        for i, c in enumerate(table.columns)
    )
    return records.where(col("typed_table") == table.typed_table).selectExpr(
        "record_id AS _record_id",
        "created_time AS _created_time",
        *cell_exprs,
        "synced_at AS _synced_at",
    )


def unpivot_cells(records: DataFrame) -> DataFrame:
    """Unpivot the output of :func:`build_typed_records` to one row per non-null cell."""
    value_columns = [f"{name}_value" for name in _PARSERS_BY_TYPE]
    return (
        records.select(
            "typed_table", "record_id", inline(arrays_zip("column_names", "cells"))
        )
        .select(
            "typed_table",
            "record_id",
            col("column_names").alias("column_name"),
            "cells.*",
        )
        .dropna(how="all", subset=value_columns)
    )


def column_summary(
    spark: SparkSession,
    wide_tables: Mapping[str, DataFrame],
    misfits: TypeMismatchCounts,
) -> DataFrame:
    """Return the type and the row, non-null and mismatch counts for each column of the :func:`wide_table` outputs."""
    columns = []
    flag_dfs = [
        create_local_df(spark, [], "typed_table string, filled map<string, boolean>")
    ]
    for table, df in wide_tables.items():
        types = {name: dtype for name, dtype in df.dtypes if name not in RECORD_COLUMNS}
        columns += [
            (table, name, dtype, misfits.get((table, name), 0))
            for name, dtype in types.items()
        ]
        non_null_entries = ", ".join(
            f"'{name}', `{name}` IS NOT NULL" for name in types
        )
        flag_dfs.append(
            df.select(
                lit(table).alias("typed_table"),
                expr(f"map({non_null_entries}) AS filled"),
            )
        )

    join_keys = ["typed_table", "column_name"]
    counts = (
        union_by_name(*flag_dfs)
        .select("typed_table", explode("filled").alias("column_name", "is_filled"))
        .groupBy(join_keys)
        .agg(count("*").alias("row_count"), count_if("is_filled").alias("non_null"))
    )
    return (
        create_local_df(
            spark,
            columns,
            "typed_table string, column_name string, landed_type string, misfits bigint",
        )
        .join(counts, join_keys, "left")
        .select(*join_keys, "landed_type", "row_count", "non_null", "misfits")
        .fillna(0)
    )


def _select_records(
    bases: Bases, tables: Sequence[PlannedTable], *columns: Column
) -> DataFrame:
    records = deduplicate_by_key(
        _extract_field_values(bases, tables), ["typed_table", "record_id"]
    )
    return records.select(
        "typed_table", "record_id", "created_time", "synced_at", *columns
    )


def _build_cells(should_populate: Callable[[str, Column], Column]) -> Column:
    def build_cell(value: Column, column_type: Column) -> Column:
        fields = {
            name: when(should_populate(name, column_type), parse(value))
            for name, parse in _PARSERS_BY_TYPE.items()
        }
        return when(
            value.isNotNull(),
            struct(*(field.alias(f"{name}_value") for name, field in fields.items())),
        )

    return zip_with("values", "types", build_cell).alias("cells")


def _mismatched_columns() -> Column:
    def is_type_mismatch(_: Column, index: Column) -> Column:
        value = get("values", index)
        planned_type = get("types", index)
        parse_failures = (
            when(planned_type == name, parse(value).isNull())
            for name, parse in _PARSERS_BY_TYPE.items()
        )
        return (
            value.isNotNull() & (planned_type != "string") & coalesce(*parse_failures)
        )

    return F.filter("column_names", is_type_mismatch)


def _extract_field_values(bases: Bases, tables: Sequence[PlannedTable]) -> DataFrame:
    routes = (
        (
            table,
            table.typed_table,
            [column.field_name for column in table.columns],
            [column.column_name for column in table.columns],
            [column.planned_type for column in table.columns],
        )
        for table in tables
    )
    return bases.routed(routes, _ROUTE_SCHEMA).withColumn(
        "values", field_values("field_names")
    )


def _parse_integer(value: Column) -> Column:
    decimal_value = json.number(value).try_cast("decimal(38,18)")
    return when(decimal_value % 1 == 0, decimal_value.try_cast("bigint"))


_PARSERS_BY_TYPE = {
    "string": json.text,
    "double": lambda value: json.number(value).try_cast("double"),
    "bigint": _parse_integer,
    "boolean": json.boolean,
    "timestamp": lambda value: read_timestamp(json.string(value)),
}
