"""Ingest record bases into typed tables for querying and into a history table of raw payloads."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    collect_set,
    sort_array,
    struct,
    unix_micros,
    xxhash64,
)

from muster.jobs.landing import (
    IS_CONTINUED,
    SnapshotKeys,
    filter_scope_days,
    land_pending_captures,
)
from muster.jobs.publish import publish_views, refresh_views
from muster.jobs.report import FAILURE, WARNING, Outcome, Report, format_error
from muster.jobs.typed_tables import (
    Run,
    TypedRefresh,
    describe_typed_tables,
    typed_table,
)
from muster.operators.joins import lookup_join
from muster.operators.small import (
    broadcast_if_small,
    collect_small,
    materialize_if_small,
    create_local_df,
    filter_by_keys,
)
from muster.operators.snapshots import top_row_per_key
from muster.parallel import map_concurrently, run_concurrently
from muster.plans.bases import typed
from muster.plans.bases.catalog import Bases, PlannedTable, is_valid_base_key
from muster.plans.roster.layer import CANONICAL_VIEWS, InterfaceLayer
from muster.sources.inputs import IndexedTable, Inputs, StoredInputs
from muster.sources.stamps import IngestionLog, compute_key_digest
from muster.sources.storage import SnapshotTable, Warehouse

HISTORY_SCHEMA = """
    as_of_date date, base_id string, base_key string, base_type string, state string, table_name string,
    table_key string, record_id string, created_time timestamp, fields string, synced_at timestamp"""


def history_table(warehouse: Warehouse) -> SnapshotTable:
    """Return the snapshot table of raw payloads from the latest run per base and day."""
    return warehouse.snapshots("record_history", HISTORY_SCHEMA, scope="base_key")


def history_stamps(warehouse: Warehouse) -> IngestionLog:
    """Return the ingestion log that tracks the stored run per base and day, including runs with no records to store."""
    return IngestionLog(warehouse, "record_history", "base_id")


def combine_with_history(inputs: Inputs, warehouse: Warehouse) -> IndexedTable:
    """Return the input records per base and day, using the history instead if it is newer or there is no input.

    The history also takes precedence if it holds the same run merged from multiple deliveries. The index contains
    the keys of the input records and, for the history, each run's table names from the ingestion log.
    """
    join_keys = ["base_id", "as_of_date"]
    input_df = inputs.or_empty("base_records")
    latest_syncs = input_df.groupBy(join_keys).agg(
        unix_micros(F.max("synced_at")).alias("delivered")
    )
    stored_runs = (
        history_stamps(warehouse).standing().join(latest_syncs, join_keys, "left")
    )
    prefer_history = "delivered IS NULL OR delivered < stamp OR delivered = stamp AND size(digests) > 1"
    runs = materialize_if_small(
        stored_runs.where(prefer_history).select(*join_keys, "stamp", "filled")
    )
    if runs.isEmpty():
        return IndexedTable(input_df, input_df)
    history_keys = broadcast_if_small(runs.select(join_keys))
    history_df = filter_by_keys(
        history_table(warehouse).read(), history_keys, prune_on="as_of_date"
    ).select(input_df.columns)
    input_df = lookup_join(input_df, history_keys, join_keys, "left_anti")
    index = runs.selectExpr(
        *join_keys,
        "timestamp_micros(stamp) AS synced_at",
        "explode_outer(filled) AS table_name",
    )
    return IndexedTable(
        index.unionByName(input_df.select(index.columns).distinct()),
        history_df.unionByName(input_df),
    )


def get_latest_runs(warehouse: Warehouse) -> dict[str, Run]:
    """Return the latest run in the history for each base, keyed by base ID."""
    latest_runs = top_row_per_key(
        history_stamps(warehouse).table.read(), ["base_id"], ["stamp", "version"]
    )
    return {
        run["base_id"]: (run["stamp"], len(run["digests"]))
        for run in collect_small(latest_runs, "bases")
    }


class BaseCapture:
    """A capture run over all enabled bases, optionally restricted to ``base_keys`` and to a single ``table_key``."""

    def __init__(
        self,
        inputs: Inputs,
        warehouse: Warehouse,
        base_keys: Collection[str] | None = None,
        table_key: str | None = None,
    ):
        self._spark = warehouse.spark
        self._inputs = inputs
        self._warehouse = warehouse
        self._table_key = table_key
        self._report = Report(warehouse, "base_capture")
        self._refresh = TypedRefresh(warehouse, self._report)

        tables = Bases(inputs.base_sources, inputs.base_records).tables
        if unknown_keys := set(base_keys or ()) - {table.base_key for table in tables}:
            raise ValueError(
                f"no captured tables in bases: {', '.join(sorted(unknown_keys))}"
            )
        enabled_bases = collect_small(
            inputs.base_sources.where("enabled").select("base_id", "base_key"), "bases"
        )
        selected_bases = [
            base
            for base in enabled_bases
            if base_keys is None or base["base_key"] in base_keys
        ]
        self._base_keys = {base["base_id"]: base["base_key"] for base in selected_bases}
        self._tables = [table for table in tables if table.base_id in self._base_keys]
        if table_key is not None and all(
            table.table_key != table_key for table in self._tables
        ):
            raise ValueError(f"no captured table has the key {table_key!r}")

    def run(self, history_only: bool = False, with_views: bool = True) -> Outcome:
        """Write new runs to the history table, refresh the typed tables from it, and publish the canonical views."""
        for key in sorted(
            key for key in self._base_keys.values() if not is_valid_base_key(key)
        ):
            self._report.note(
                FAILURE,
                "bad_base_key",
                key,
                "use a-z first, then a-z, digits and single underscores",
            )
        valid_base_keys = {
            base_id: key
            for base_id, key in self._base_keys.items()
            if is_valid_base_key(key)
        }
        failed_base_ids = self._write_history(valid_base_keys)
        refresh_views(self._warehouse, self._report, "base_records")
        if history_only:
            return self._report.close()

        layer = InterfaceLayer(StoredInputs(self._warehouse.root, self._with_history))
        tables_to_refresh = [
            table
            for table in self._typed_tables
            if table.base_id not in failed_base_ids
        ]
        run_concurrently(
            self._spark,
            lambda: self._refresh.run(
                layer.bases, tables_to_refresh, get_latest_runs(self._warehouse)
            ),
            lambda: self._publish(layer, CANONICAL_VIEWS if with_views else ()),
        )
        self._report_columns()
        return self._report.close()

    def stored_tables(self) -> dict[str, DataFrame]:
        """Read this capture's stored typed tables, keyed by table name."""
        tables = {
            name: typed_table(self._warehouse, name) for name in self._stored_names()
        }
        return dict(
            zip(
                tables,
                map_concurrently(
                    self._spark, lambda table: table.read(), tables.values()
                ),
            )
        )

    def table_summary(self, session: SparkSession | None = None) -> DataFrame:
        """Return each typed table's ``action`` in this run and its state as seen by ``session`` (default: the job's)."""
        session = session or self._spark
        actions = create_local_df(
            session, self._refresh.actions.items(), "typed_table string, action string"
        )
        return actions.join(
            describe_typed_tables(session, self._warehouse, self._stored_names()),
            "typed_table",
            "left",
        )

    def column_summary(self) -> DataFrame:
        """Return each stored column's type, table row count, value count and number of failed casts."""
        return typed.column_summary(
            self._spark, self.stored_tables(), self._refresh.misfits
        )

    def _stored_names(self) -> list[str]:
        return [
            t.typed_table
            for t in self._typed_tables
            if typed_table(self._warehouse, t.typed_table).standing()
        ]

    @property
    def _typed_tables(self) -> list[PlannedTable]:
        return [
            t
            for t in self._tables
            if is_valid_base_key(t.base_key) and self._table_key in (None, t.table_key)
        ]

    def _with_history(self) -> Inputs:
        """Combine the inputs with the history, so a base missing from today's delivery keeps its latest records."""
        inputs = self._inputs.reopened()
        if not inputs.has("user_snapshots"):
            inputs = inputs.with_frames(
                user_snapshots=inputs.or_empty("user_snapshots")
            )
        return inputs.with_frames(
            base_records=lambda: combine_with_history(inputs, self._warehouse)
        )

    def _write_history(self, base_keys: Mapping[str, str]) -> set[str]:
        """Write the latest run per base and day, if it is new, and return the IDs of the bases whose write failed.

        A base's daily snapshot is overwritten in full, so it includes all tables even when only one is requested.
        Additional records for an already stored run are merged with the existing ones.
        """
        records = self._inputs.base_records
        tables = [table for table in self._tables if table.base_id in base_keys]
        tables_df = create_local_df(
            self._spark,
            [
                (t.base_id, t.base_key, t.base_type, t.state, t.table_name, t.table_key)
                for t in tables
            ],
            "base_id string, base_key string, base_type string, state string, table_name string, table_key string",
        )
        settings_hash = xxhash64(
            sort_array(collect_list(struct(*tables_df.columns)))
        ).alias("settings")
        base_settings = tables_df.groupBy("base_id").agg(
            settings_hash, collect_set("table_name").alias("kept_tables")
        )
        runs = records.groupBy("base_id", "as_of_date", "synced_at").agg(
            compute_key_digest("table_name", "record_id"),
            collect_set("table_name").alias("filled"),
        )
        latest_runs = (
            top_row_per_key(
                runs.where(col("base_id").isin(sorted(base_keys))),
                ["base_id", "as_of_date"],
                ["synced_at"],
            )
            .withColumn("stamp", unix_micros("synced_at"))
            .join(base_settings, "base_id", "left")
            .withColumn("filled", array_intersect("filled", "kept_tables"))
        )

        def write_snapshots(
            pending_runs: DataFrame, snapshot_keys: SnapshotKeys
        ) -> None:
            run_tables = pending_runs.select("base_id", "as_of_date", "synced_at").join(
                tables_df, "base_id"
            )
            df = records
            continued_keys = rekey_by_base_key(
                filter_scope_days(pending_runs, ingestion_log, IS_CONTINUED)
            )
            if continued_keys:
                df = records.unionByName(
                    history.read_snapshots(continued_keys).select(records.columns)
                )
            df = filter_by_keys(df, run_tables, prune_on="as_of_date").distinct()
            history.replace_snapshots(
                df, rekey_by_base_key(snapshot_keys), carries_rows=bool(continued_keys)
            )

        def rekey_by_base_key(snapshot_keys: SnapshotKeys) -> SnapshotKeys:
            return [(day, base_keys[base_id]) for day, base_id in snapshot_keys]

        history = history_table(self._warehouse)
        ingestion_log = history_stamps(self._warehouse)
        return land_pending_captures(
            latest_runs, ingestion_log, self._report, write_snapshots
        )

    def _publish(self, layer: InterfaceLayer, views: Collection[str]) -> None:
        try:
            publish_views(layer, views)
        except Exception as error:
            self._report.note(
                FAILURE, "views_not_refreshed", "canonical views", format_error(error)
            )

    def _report_columns(self) -> None:
        for table in self._typed_tables:
            for column in table.columns:
                qualified_name = f"{table.typed_table}.{column.column_name}"
                if column.collided:
                    self._report.note(
                        WARNING,
                        "name_collision",
                        qualified_name,
                        f"holds the field {column.field_name!r}",
                    )
                if failed_casts := self._refresh.misfits.get(
                    (table.typed_table, column.column_name)
                ):
                    self._report.note(
                        WARNING,
                        "failed_cast",
                        qualified_name,
                        f"{failed_casts} values are not {column.planned_type}",
                    )


def base_capture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture all enabled bases and return the column summary of the typed tables."""
    capture = BaseCapture(Inputs(spark, data_dir), Warehouse.scratch(spark))
    capture.run()
    return capture.column_summary()
