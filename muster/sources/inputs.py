"""The input tables and their declared schemas."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from muster.operators.small import create_local_df
from muster.operators.snapshots import get_latest_snapshot
from muster.sources.paths import exists
from muster.sources.raw_files import RAW_READERS

SCHEMAS = {
    "user_snapshots": """
        as_of_date date, state string, id bigint, email string, join_date string, phone_number string,
        first_name string, last_name string, county string, zip_code string, source_code string,
        regional_admin string, shifted string, training string, role string""",
    "shift_snapshots": """
        as_of_date date, state string, shift_id bigint, inserted_at string, date date, start_time string,
        end_time string, timezone string, locations string, county string, first_name string,
        last_name string, phone_number string, email string, role string, source string""",
    "portal_pulls": """
        page_id bigint, feed string, state string, pulled_at timestamp, error string, body string""",
    "training_pages": """
        page_id bigint, as_of_date date, state string, path string, html string""",
    "base_sources": """
        base_id string, name string, state string, base_type string, base_key string, enabled boolean,
        exclude_tables array<string>,
        table_schemas array<struct<name: string, fields: array<struct<name: string, type: string>>>>,
        canonical_overrides string, upsert_enabled boolean, upsert_table string,
        field_map_overrides string""",
    "base_records": """
        as_of_date date, synced_at timestamp, base_id string, table_name string, record_id string,
        created_time timestamp, fields string""",
    "board_sources": """
        project_gid string, name string, state string, workspace_gid string, project_kind string,
        stage_order array<string>, email_field_name string, email_from_notes boolean,
        phone_field_name string, phone_from_notes boolean, enabled boolean""",
    "board_captures": """
        as_of_date date, captured_at timestamp, project_gid string, resource_type string, gid string,
        payload string""",
    "tracker_rows": """
        workbook_id bigint, synced_at timestamp, tab string, row_no int, cells array<string>""",
    "event_signups": """
        signup_id bigint, event_id bigint, timeslot_id bigint, status string,
        user__given_name string, given_name_at_signup string,
        user__family_name string, family_name_at_signup string,
        user__email_address string, email_at_signup string,
        user__phone_number string, phone_number_at_signup string,
        user__postal_code string, postal_code_at_signup string,
        custom_field_values string, referrer__url string, utc_start_date timestamp,
        utc_created_date timestamp""",
    "export_targets": """
        target_key string, target_type string, sheet_title string, source_codes array<string>,
        enabled boolean, share_with array<string>""",
    "code_archive": """
        source_code string, external_flag string""",
}

# Only these columns are assumed to be non-null. Any other may hold null, duplicate or malformed values.
NON_NULL_COLUMNS = {
    "user_snapshots": ["as_of_date", "state"],
    "shift_snapshots": ["as_of_date", "state"],
    "portal_pulls": ["page_id", "feed", "state", "pulled_at"],
    "training_pages": ["page_id", "as_of_date", "state", "path"],
    "base_sources": [
        "base_id",
        "name",
        "state",
        "base_type",
        "base_key",
        "enabled",
        "upsert_enabled",
    ],
    "base_records": ["as_of_date", "synced_at", "base_id", "table_name", "record_id"],
    "board_sources": [
        "project_gid",
        "name",
        "state",
        "project_kind",
        "email_from_notes",
        "phone_from_notes",
        "enabled",
    ],
    "board_captures": [
        "as_of_date",
        "captured_at",
        "project_gid",
        "resource_type",
        "gid",
        "payload",
    ],
    "tracker_rows": ["workbook_id", "synced_at", "tab", "row_no", "cells"],
    "event_signups": ["signup_id", "event_id"],
    "export_targets": ["target_key", "target_type", "sheet_title", "enabled"],
    "code_archive": [],
}

# Tables that the capture jobs parse from the raw tables. When one is provided, queries use it instead of reparsing.
PARSED_TABLES = ("board_tasks", "board_structures", "tracker_cells", "training_signups")


class IndexedTable(NamedTuple):
    """A snapshot table's ``rows`` and a much smaller ``index`` covering the same dates, scopes and runs."""

    index: DataFrame
    rows: DataFrame


FrameProvider = DataFrame | Callable[[], DataFrame | IndexedTable]


class Inputs:
    """The input tables in a directory.

    Each is either a Parquet file or directory named ``<table>.parquet``, or a ``<table>`` directory of raw files as
    described in :mod:`muster.sources.raw_files`. Tables are exposed as attributes, such as ``inputs.user_snapshots``,
    and loaded lazily. A DataFrame or loader function passed by keyword overrides the table of that name,
    which is how one job's output feeds the next job.
    """

    def __init__(self, spark: SparkSession, source: "Source", **frames: FrameProvider):
        if unknown_tables := frames.keys() - {*SCHEMAS, *PARSED_TABLES}:
            raise ValueError(f"not input tables: {', '.join(sorted(unknown_tables))}")
        self.spark = spark
        if isinstance(source, Inputs):
            self.folder = source.folder
            self._frames = {**source._frames, **frames}
            self._opened = {
                table: loaded
                for table, loaded in source._opened.copy().items()
                if table not in frames
            }
        else:
            self.folder = str(source).rstrip("/")
            self._frames = frames
            self._opened = {}

    def __getattr__(self, table: str) -> DataFrame:
        if table not in SCHEMAS and not (table in PARSED_TABLES and self.has(table)):
            raise AttributeError(table)
        return self._indexed(table).rows

    def index_of(self, table: str) -> DataFrame:
        """Return the table's index for cheap date and scope lookups, or the table itself if it has no index."""
        return self._indexed(table).index

    def latest(self, table: str) -> DataFrame:
        """Return the latest snapshot for each state. For a landed table, older snapshots' files are not opened."""
        return get_latest_snapshot(
            getattr(self, table), ["state"], index=self.index_of(table)
        )

    def with_frames(self, **frames: FrameProvider) -> "Inputs":
        """Return a copy of these inputs with the given tables overridden."""
        return Inputs(self.spark, self, **frames)

    def reopened(self) -> "Inputs":
        """Return a refreshed copy of these inputs. Once loaded, a table otherwise keeps its original file listing."""
        return Inputs(self.spark, self.folder, **self._frames)

    def has(self, table: str) -> bool:
        """Return whether the table is available, either as an override or in the input directory."""
        if table in self._frames:
            return True
        return table in SCHEMAS and (
            exists(self.spark, self._path(table)) or self._has_raw_files(table)
        )

    def or_empty(self, table: str) -> DataFrame:
        """Return the table, or an empty DataFrame with its schema if it is missing."""
        return (
            getattr(self, table)
            if self.has(table)
            else create_local_df(self.spark, [], SCHEMAS[table])
        )

    def stream(self, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Return a streaming DataFrame over the table's existing and future Parquet or raw files."""
        reader = self.spark.readStream
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if self._is_raw(table):
            return RAW_READERS[table](reader, f"{self.folder}/{table}")
        # A file stream source requires a plain path to be a directory. A glob also matches a single file.
        return reader.schema(SCHEMAS[table]).parquet(
            f"{self.folder}/{{{table}.parquet}}"
        )

    def _indexed(self, table: str) -> IndexedTable:
        if table not in self._opened:
            provider = self._frames.get(table, lambda: self._open(table))
            loaded = provider if isinstance(provider, DataFrame) else provider()
            self._opened.setdefault(
                table,
                (
                    loaded
                    if isinstance(loaded, IndexedTable)
                    else IndexedTable(loaded, loaded)
                ),
            )
        return self._opened[table]

    def _open(self, table: str) -> DataFrame:
        if self._is_raw(table):
            return RAW_READERS[table](self.spark.read, f"{self.folder}/{table}")
        return self.spark.read.schema(SCHEMAS[table]).parquet(self._path(table))

    def _is_raw(self, table: str) -> bool:
        return self._has_raw_files(table) and not exists(self.spark, self._path(table))

    def _has_raw_files(self, table: str) -> bool:
        return table in RAW_READERS and exists(self.spark, f"{self.folder}/{table}")

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"


class StoredInputs(Inputs):
    """Inputs partly backed by the warehouse at ``root``. ``load_inputs`` rebuilds them on each refresh."""

    def __init__(self, root: str, load_inputs: Callable[[], Inputs]):
        inputs = load_inputs()
        super().__init__(inputs.spark, inputs)
        self.root = root
        self._gather = load_inputs

    def reopened(self) -> "StoredInputs":
        return StoredInputs(self.root, self._gather)


InputSource = str | Inputs
"""The source for a built-in query: a directory of input tables, or an ``Inputs`` with some tables overridden."""
