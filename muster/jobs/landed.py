"""Expose warehouse tables as inputs, so views see the full history when the input folder has only today's data."""

from functools import partial

from muster.jobs.base_capture import history_table, combine_with_history
from muster.jobs.board_capture import structure_table, task_table
from muster.jobs.portal_landing import snapshot_table
from muster.jobs.tracker_capture import cell_table, get_indexed_cells
from muster.jobs.training_sync import signup_table
from muster.jobs.volunteer_export import target_table, merge_export_targets
from muster.operators.small import create_local_df
from muster.plans.portal.pulls import CLAIMS_FEED, USERS_FEED
from muster.sources.inputs import IndexedTable, Inputs, StoredInputs
from muster.sources.storage import SnapshotTable, Warehouse


def with_landed_tables(inputs: Inputs, warehouse: Warehouse) -> Inputs:
    """Return the inputs combined with the tables landed so far. Tables are opened lazily.

    Snapshots and parsed captures are read from the warehouse, which also avoids reparsing them. Stored records and
    export targets only fill gaps in the inputs, since the inputs can contain more than a job persists.
    Each dated table has an index, built from its partition names or ingestion log, that views use to find the latest dates.
    """
    return StoredInputs(warehouse.root, lambda: _gather(inputs.reopened(), warehouse))


def with_landed_users(inputs: Inputs, warehouse: Warehouse) -> Inputs:
    """Return the inputs with only the account snapshots read from the warehouse, for captures that look up users."""
    table = snapshot_table(warehouse, USERS_FEED)
    return inputs.with_frames(
        user_snapshots=lambda: (
            _indexed(table)
            if table.is_seeded()
            else inputs.reopened().or_empty("user_snapshots")
        )
    )


def _gather(inputs: Inputs, warehouse: Warehouse) -> Inputs:
    snapshot_tables = {
        "user_snapshots": snapshot_table(warehouse, USERS_FEED),
        "shift_snapshots": snapshot_table(warehouse, CLAIMS_FEED),
    }
    parsed_tables = {
        "board_tasks": task_table(warehouse),
        "board_structures": structure_table(warehouse),
        "training_signups": signup_table(warehouse),
    }
    loaders = {
        name: partial(_indexed, table)
        for name, table in snapshot_tables.items()
        if table.is_seeded()
    }
    loaders |= {
        name: partial(_indexed, table)
        for name, table in parsed_tables.items()
        if table.exists()
    }
    if cell_table(warehouse).exists():
        loaders["tracker_cells"] = lambda: get_indexed_cells(warehouse)
    if history_table(warehouse).exists():
        loaders["base_records"] = lambda: combine_with_history(inputs, warehouse)
    if target_table(warehouse).is_seeded():
        loaders["export_targets"] = lambda: merge_export_targets(inputs, warehouse)
    return inputs.with_frames(**loaders)


def _indexed(table: SnapshotTable) -> IndexedTable:
    return IndexedTable(
        create_local_df(
            table.spark, table.snapshots(), f"as_of_date date, {table.scope} string"
        ),
        table.read(),
    )
