"""Maintain one typed table per base table, registered in the catalog and up to date with the base's latest run."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from muster.jobs.report import Report
from muster.operators.joins import union_by_name
from muster.operators.small import create_local_df
from muster.parallel import map_concurrently
from muster.plans.bases import typed
from muster.plans.bases.catalog import Bases, PlannedTable
from muster.session import get_scratch_dir
from muster.sources.names import (
    create_database,
    get_qualified_name,
    register_version_view,
)
from muster.sources.paths import list_subdirs
from muster.sources.storage import Table, Warehouse
from muster.sources.versioned import TableVersion, VersionedTable

CREATED = "created"
REPLACED = "replaced"
UNCHANGED = "unchanged"
FAILED = "failed"

Run = Sequence[int]
"""A base's capture timestamp in microseconds and its delivery count. Empty if the base was never captured."""


def typed_table(warehouse: Warehouse, name: str) -> VersionedTable:
    """Return the named typed table. Each version has its own schema, which evolves with the base."""
    return warehouse.versioned(f"bases/{name}")


def register_typed_tables(warehouse: Warehouse) -> list[str]:
    """Register all stored typed tables in the catalog and return their names. Each new application must do this."""
    names = sorted(list_subdirs(warehouse.spark, warehouse.path("bases"), "*__*"))
    versions = {
        name: version
        for name in names
        if (version := typed_table(warehouse, name).standing())
    }
    create_database(warehouse)
    map_concurrently(
        warehouse.spark,
        lambda name: _register_table(warehouse, name, versions[name]),
        versions,
    )
    return list(versions)


def describe_typed_tables(
    spark: SparkSession, warehouse: Warehouse, names: Collection[str]
) -> DataFrame:
    """Return each named typed table's row count, latest sync time and schema, as seen by the given session."""
    dfs_by_name = dict(
        zip(
            names,
            map_concurrently(
                spark,
                lambda name: spark.table(get_qualified_name(warehouse, name)),
                names,
            ),
        )
    )
    schemas = [
        (name, df.columns, [dtype for _, dtype in df.dtypes])
        for name, df in dfs_by_name.items()
    ]
    records_df = union_by_name(
        create_local_df(spark, [], "typed_table string, _synced_at timestamp"),
        *(
            df.select(lit(name).alias("typed_table"), "_synced_at")
            for name, df in dfs_by_name.items()
        ),
    )
    stats_df = records_df.groupBy("typed_table").agg(
        F.count("*").alias("row_count"), F.max("_synced_at").alias("synced_at")
    )
    return (
        create_local_df(
            spark,
            schemas,
            "typed_table string, column_names array<string>, column_types array<string>",
        )
        .join(stats_df, "typed_table", "left")
        .select(*stats_df.columns, "column_names", "column_types")
        .fillna(0)
    )


class TypedRefresh:
    """Refreshes typed tables, recording each table's result in ``actions`` and type mismatch counts in ``misfits``.

    Each table version stores its lineage (source run and field metadata), so a table whose base is unchanged is neither
    parsed nor written. If a write fails, that table keeps its previous rows and schema and does not block the others.
    """

    def __init__(self, warehouse: Warehouse, report: Report):
        self.actions: dict[str, str] = {}
        self.misfits: dict[tuple[str, str], int] = {}
        self._warehouse = warehouse
        self._report = report

    def run(
        self,
        bases: Bases,
        tables: Sequence[PlannedTable],
        latest_runs: Mapping[str, Run],
    ) -> None:
        """Refresh each table to its base's latest run. ``latest_runs`` is keyed by base id."""
        warehouse, lineage_by_table = self._warehouse, {}
        create_database(warehouse)

        def check_freshness(table: PlannedTable) -> None:
            name = table.typed_table
            lineage = _build_lineage(table, latest_runs.get(table.base_id, ()))
            current = typed_table(warehouse, name).standing()
            if current:
                self._report.isolate([name], lambda _: self._adopt(name, current))
            if (
                current
                and current.origin["source"] == lineage["source"]
                and current.origin["run"] >= lineage["run"]
            ):
                self.actions[name] = UNCHANGED
            else:
                self.actions[name], lineage_by_table[name] = FAILED, lineage

        def rewrite(base_keys: Sequence[str]) -> None:
            self._rewrite(
                bases,
                [table for table in stale_tables if table.base_key in base_keys],
                lineage_by_table,
            )

        map_concurrently(warehouse.spark, check_freshness, tables)
        stale_tables = [
            table for table in tables if table.typed_table in lineage_by_table
        ]
        self._report.isolate(
            sorted({table.base_key for table in stale_tables}), rewrite
        )

    def _rewrite(
        self,
        bases: Bases,
        tables: Sequence[PlannedTable],
        lineage_by_table: Mapping[str, dict],
    ) -> None:
        spark = self._warehouse.spark

        # Parse all payloads in one pass and stage them partitioned by table, so each write reads only its partition.
        records_df = typed.build_provisional_records(bases, tables)
        staging_table = Table(
            spark, get_scratch_dir(spark, "typed"), records_df.schema, ["typed_table"]
        )
        staging_table.overwrite(records_df)
        staged_df = staging_table.read()
        mismatches = typed.aggregate_type_mismatches(staged_df)

        def write(batch: Sequence[PlannedTable]) -> None:
            for table in batch:
                name = table.typed_table
                table_mismatches = {
                    column: count
                    for (table_name, column), count in mismatches.items()
                    if table_name == name
                }
                target = typed_table(self._warehouse, name)
                version = target.replace(
                    typed.wide_table(staged_df, table),
                    {**lineage_by_table[name], "misfits": table_mismatches},
                )
                self.actions[name] = CREATED if version.number == 1 else REPLACED
                self._adopt(name, version)

        resolved_tables = typed.resolve_column_types(tables, mismatches)
        map_concurrently(
            spark,
            lambda table: self._report.isolate([table], write, lambda t: t.typed_table),
            resolved_tables,
        )
        staging_table.overwrite(create_local_df(spark, [], records_df.schema))

    def _adopt(self, name: str, version: TableVersion) -> None:
        table_mismatches = version.origin["misfits"]
        self.misfits.update(
            {
                (name, column): table_mismatches.get(column, 0)
                for column in version.schema.names
            }
        )
        _register_table(self._warehouse, name, version)


def _build_lineage(table: PlannedTable, run: Run) -> dict:
    fields = [
        [column.field_name, column.column_name, column.planned_type]
        for column in table.columns
    ]
    return {
        "source": {
            "base_id": table.base_id,
            "table_name": table.table_name,
            "fields": fields,
        },
        "run": list(run),
    }


def _register_table(warehouse: Warehouse, name: str, version: TableVersion) -> None:
    description = "The current records of {table_name} in base {base_id}".format_map(
        version.origin["source"]
    )
    register_version_view(warehouse, name, version, description)
