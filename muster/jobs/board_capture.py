"""Ingest board captures as daily snapshots of tasks and board structure."""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, to_json, unix_micros, xxhash64

from muster.jobs.landing import (
    IS_CONTINUED,
    SnapshotKeys,
    filter_scope_days,
    land_pending_captures,
)
from muster.jobs.publish import refresh_views
from muster.jobs.report import WARNING, Outcome, Report
from muster.operators.joins import union_by_name
from muster.operators.snapshots import top_row_per_key
from muster.plans.boards import reports
from muster.plans.boards.captures import (
    BOARD_DAY_KEY,
    TASK_KEY,
    Boards,
    RawBoards,
    with_project_names,
)
from muster.plans.boards.fields import build_field_catalog
from muster.sources.inputs import Inputs
from muster.sources.stamps import IngestionLog, compute_key_digest
from muster.sources.storage import SnapshotTable, Warehouse

TASK_SCHEMA = """
    as_of_date date, task_gid string, project_gid string, project_name string, state string,
    task_name string, stage string, stage_gid string, stage_order bigint, source_tags string,
    parsed_email string, email_source string, notes_had_email boolean, parsed_phone string,
    phone_source string, notes_residual string, assignee_name string, assignee_email string,
    completed boolean, completed_at timestamp, due_on date, start_on date, num_subtasks bigint,
    task_created_at timestamp, task_modified_at timestamp, custom_fields_json string, permalink_url string"""
STRUCTURE_SCHEMA = """
    as_of_date date, project_gid string, project_name string, state string, workspace_gid string,
    team_name string, owner_name string, archived boolean, project_created_at timestamp,
    project_modified_at timestamp, project_notes string, sections array<struct<gid: string, name: string>>,
    section_names array<string>, custom_field_names array<string>, n_custom_fields bigint,
    custom_field_settings_json string"""


def task_table(warehouse: Warehouse) -> SnapshotTable:
    """Return the snapshot table of tasks per board and day."""
    return warehouse.snapshots("board_tasks", TASK_SCHEMA, scope="project_gid")


def structure_table(warehouse: Warehouse) -> SnapshotTable:
    """Return the snapshot table of metadata per board and day, including the raw custom field definitions."""
    return warehouse.snapshots(
        "board_structures", STRUCTURE_SCHEMA, scope="project_gid"
    )


def capture_stamps(warehouse: Warehouse) -> IngestionLog:
    """Return the ingestion log that tracks the stored capture per board and day."""
    return IngestionLog(warehouse, "board_tasks", "project_gid")


def capture_boards(inputs: Inputs, warehouse: Warehouse) -> Outcome:
    """Overwrite task and structure snapshots with the new captures of enabled boards, and warn about drift.

    A board's snapshots are also reprocessed when its registry row changes, because that row controls parsing.
    Additional objects for an already stored capture are merged with the existing ones.
    """
    report = Report(warehouse, "board_capture")
    tasks = task_table(warehouse)
    structures = structure_table(warehouse)
    ingestion_log = capture_stamps(warehouse)
    boards = _get_enabled_boards(inputs, compute_key_digest("resource_type", "gid"))
    settings_json = to_json(
        struct(*(name for name in inputs.board_sources.columns if name != "name"))
    )
    captures = boards.kept.withColumns(
        {"stamp": unix_micros("captured_at"), "settings": xxhash64(settings_json)}
    )
    landed_dates: set[date] = set()

    def write_snapshots(
        pending_captures: DataFrame, snapshot_keys: SnapshotKeys
    ) -> None:
        pending_boards = replace(boards, kept=pending_captures)
        dates = {day for day, _ in snapshot_keys}
        continued_keys = filter_scope_days(
            pending_captures, ingestion_log, IS_CONTINUED
        )
        merged_structures = _merge_with_stored(
            pending_boards.structures(), structures, continued_keys, BOARD_DAY_KEY
        )
        structures.replace_snapshots(
            merged_structures, snapshot_keys, carries_rows=bool(continued_keys)
        )
        merged_tasks = _merge_with_stored(
            pending_boards.tasks(), tasks, continued_keys, TASK_KEY
        ).drop("project_name")
        enriched_tasks = with_project_names(merged_tasks, structures.read_days(dates))
        tasks.replace_snapshots(
            enriched_tasks, snapshot_keys, carries_rows=bool(continued_keys)
        )
        landed_dates.update(dates)

    land_pending_captures(captures, ingestion_log, report, write_snapshots)
    refresh_views(warehouse, report, "board_captures")

    landed_tasks = tasks.read_days(landed_dates)
    unlisted_stages = (
        landed_tasks.where("stage IS NOT NULL AND stage_order IS NULL")
        .groupBy(*BOARD_DAY_KEY, "stage")
        .count()
    )
    report.note_each(
        unlisted_stages, WARNING, "unlisted_stage", BOARD_DAY_KEY, ["stage", "count"]
    )
    residual_note_counts = (
        landed_tasks.dropna(subset="notes_residual").groupBy(BOARD_DAY_KEY).count()
    )
    report.note_each(
        residual_note_counts, WARNING, "leftover_notes", BOARD_DAY_KEY, ["count"]
    )
    archived_boards = structures.read_days(landed_dates).where("archived")
    report.note_each(
        archived_boards, WARNING, "board_archived", BOARD_DAY_KEY, ["project_name"]
    )
    return report.close()


def build_stored_field_catalog(warehouse: Warehouse) -> DataFrame:
    """Build a daily catalog of each stored board's custom fields, with type changes and fill rates."""
    return build_field_catalog(
        structure_table(warehouse).read(), task_table(warehouse).read()
    )


def preview_boards(inputs: Inputs) -> dict[str, DataFrame]:
    """Dry-run the board capture, returning counts and masked rows without writing anything."""
    boards = _get_enabled_boards(inputs)
    tasks = boards.tasks()
    return {
        "coverage": reports.compute_capture_coverage(boards.kept, tasks),
        "values": reports.profile_values(tasks),
        "masked tasks": reports.mask_task_pii(tasks),
    }


def board_capture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all captures of the enabled boards and return the stored tasks."""
    warehouse = Warehouse.scratch(spark)
    capture_boards(Inputs(spark, data_dir), warehouse)
    return task_table(warehouse).read()


def board_field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all captures of the enabled boards and return the catalog of their stored custom fields."""
    warehouse = Warehouse.scratch(spark)
    capture_boards(Inputs(spark, data_dir), warehouse)
    return build_stored_field_catalog(warehouse)


def _merge_with_stored(
    df: DataFrame,
    table: SnapshotTable,
    snapshot_keys: SnapshotKeys,
    key_cols: list[str],
) -> DataFrame:
    """Merge ``df`` with the given stored snapshots, preferring the incoming row for each key."""
    if not snapshot_keys:
        return df
    return top_row_per_key(
        union_by_name(
            df.withColumn("is_new", lit(True)), table.read_snapshots(snapshot_keys)
        ),
        key_cols,
        ["is_new"],
    )


def _get_enabled_boards(inputs: Inputs, *aggregations: Column) -> Boards:
    return RawBoards.of(
        inputs.board_sources.where("enabled"), inputs.board_captures, *aggregations
    )
