"""Target table schemas for the registered bases, derived from their field metadata.

Using metadata instead of inferring the schema from records means that an empty table still has all its
columns, and that a column's type does not depend on which values are populated.
"""

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_prepend,
    broadcast,
    coalesce,
    col,
    concat_ws,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from muster.functions import json_text
from muster.functions.binding import let
from muster.functions.text import identifier
from muster.operators.small import collect_small, create_local_df
from muster.operators.snapshots import get_latest_snapshot, top_row_per_key
from muster.parallel import locked_cached_property
from muster.sources.inputs import Inputs

# Source field types by target Spark type. All other field types map to string.
FIELD_TYPES = {
    "double": ["number", "currency", "percent", "duration"],
    "bigint": ["autoNumber", "count", "rating"],
    "boolean": ["checkbox"],
    "timestamp": ["date", "dateTime", "createdTime", "lastModifiedTime"],
}


def build_table_plan(registry: DataFrame) -> DataFrame:
    """Return one row per captured table with its planned ``columns``, keeping the last table if keys collide."""
    tables_df = (
        registry.where("enabled")
        .select("*", posexplode("table_schemas").alias("table_no", "table"))
        .where("array_contains(exclude_tables, table.name) IS NOT TRUE")
        .withColumn("table_key", identifier("table.name"))
    )
    fields = coalesce("table.fields", array())

    def plan_column(field: Column, column_name: Column) -> Column:
        type_cases = (
            when(field["type"].isin(source_types), spark_type)
            for spark_type, source_types in FIELD_TYPES.items()
        )
        return struct(
            field["name"].alias("field_name"),
            column_name.alias("column_name"),
            coalesce(*type_cases, lit("string")).alias("planned_type"),
            (column_name != identifier(field["name"])).alias("collided"),
        )

    column_names = _resolve_name_collisions(transform(fields["name"], identifier))
    return top_row_per_key(tables_df, ["base_id", "table_key"], ["table_no"]).select(
        "base_id",
        "base_key",
        "base_type",
        "state",
        "canonical_overrides",
        col("table.name").alias("table_name"),
        "table_key",
        concat_ws("__", "base_key", "table_key").alias("typed_table"),
        zip_with(fields, column_names, plan_column).alias("columns"),
    )


def build_column_plan(registry: DataFrame) -> DataFrame:
    """Explode the output of :func:`build_table_plan` to one row per column."""
    return (
        build_table_plan(registry)
        .select("*", posexplode("columns").alias("index", "column"))
        .selectExpr(
            "base_id",
            "table_name",
            "table_key",
            "typed_table",
            "index + 1 AS position",
            "column.*",
        )
        .drop("collided")
    )


@dataclass(frozen=True)
class PlannedColumn:
    field_name: str | None
    column_name: str
    planned_type: str
    collided: bool


@dataclass(frozen=True)
class PlannedTable:
    """A row returned by :func:`build_table_plan`."""

    base_id: str
    base_key: str
    base_type: str
    state: str
    canonical_overrides: str | None
    table_name: str | None
    table_key: str
    typed_table: str
    columns: Sequence[PlannedColumn]

    @cached_property
    def fields(self) -> dict[str, str | None]:
        """A mapping from column name to source field name."""
        return {column.column_name: column.field_name for column in self.columns}


class Bases:
    """The registry of bases together with their captured records.

    The registry determines the structure of every query plan over the records, so its table plan is
    collected to the driver with a size check. The records themselves are never collected, and their runs are
    looked up in ``index`` if one is provided.
    """

    def __init__(
        self, registry: DataFrame, records: DataFrame, index: DataFrame | None = None
    ):
        self.registry = registry
        self.records = records
        self._index = index

    @classmethod
    def of(cls, inputs: Inputs) -> "Bases":
        return cls(
            inputs.base_sources, inputs.base_records, inputs.index_of("base_records")
        )

    @locked_cached_property
    def tables(self) -> list[PlannedTable]:
        rows = collect_small(build_table_plan(self.registry), "captured tables")
        tables = [
            PlannedTable(
                **{**row, "columns": [PlannedColumn(**c) for c in row["columns"]]}
            )
            for row in rows
        ]
        return sorted(tables, key=lambda table: table.typed_table)

    @locked_cached_property
    def newest_run(self) -> DataFrame:
        """The rows of each base's latest run, which may include exact duplicates."""
        return get_latest_snapshot(self.records, ["base_id"], "synced_at", self._index)

    def routed(self, routes: Iterable[tuple], schema: str) -> DataFrame:
        """Join the current records of the tables in ``routes`` to their per-table extraction config.

        A route is a planned table followed by values matching ``schema``. Expressing the differences between
        bases as data lets them share one scan, whereas a plan branch per base would need one scan each.
        """
        rows = [(table.base_id, table.table_name, *values) for table, *values in routes]
        routes_df = create_local_df(
            self.records.sparkSession,
            rows,
            f"base_id string, table_name string, {schema}",
        )
        table_names = sorted(
            {table_name for _, table_name, *_ in rows if table_name is not None}
        )
        records_df = self.newest_run.where(col("table_name").isin(table_names))
        return records_df.join(broadcast(routes_df), ["base_id", "table_name"])


def is_valid_base_key(key: str) -> bool:
    """Check a base key's format. Double underscores are reserved as the separator between base and table keys."""
    return re.fullmatch(r"[a-z](?:_?[a-z0-9])*_?", key) is not None


def field_values(field_names_col: str) -> Column:
    """Extract from a record's payload the JSON values of the fields named in an array column."""
    return let(
        json_text.parse_members("fields"),
        lambda payload: transform(
            field_names_col, lambda name: json_text.get_member(payload, name)
        ),
    )


def parse_name_overrides(
    overrides_json: str | None, *path: str
) -> Mapping[str, str | None]:
    """Return the string and null entries of the registry JSON object at ``path``, ignoring malformed input."""
    try:
        node = json.loads(overrides_json or "{}")
    except json.JSONDecodeError:
        return {}
    for segment in path:
        node = node.get(segment) if isinstance(node, dict) else None
    if not isinstance(node, dict):
        return {}
    return {
        key: name for key, name in node.items() if name is None or isinstance(name, str)
    }


def _resolve_name_collisions(names: Column) -> Column:
    def append_unique_name(used_names: Column, name: Column) -> Column:
        suffixes = sequence(lit(2), size(used_names) + 2).cast("array<string>")
        candidates = array_prepend(
            transform(suffixes, lambda suffix: concat_ws("_", name, suffix)), name
        )
        return array_append(used_names, array_except(candidates, used_names)[0])

    return aggregate(names, array().cast("array<string>"), append_unique_name)
