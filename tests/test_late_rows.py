"""Tests for tracker reads whose rows arrive in separate deliveries."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from muster.cli import main
from muster.jobs.delivery import build_capture_inventory, land_delivery
from muster.jobs.report import findings_table
from muster.jobs.tracker_capture import (
    capture_trackers,
    cell_table,
    preview_trackers,
    tracker_row_archive,
)
from muster.operators import small
from muster.plans.trackers import grid
from muster.sources.inputs import Inputs
from muster.sources.stamps import IngestionLog
from muster.sources.storage import Table, Warehouse
from tests.builders import (
    at,
    list_data_files,
    make_date,
    rows,
    make_sheet_rows,
    write_table,
)

GRID = [
    ["", "", "Learning"],
    ["State", "Abbrev", "Quiz"],
    ["Ohio", "OH", "a"],
    ["Iowa", "IA", "b"],
]
GROUPS, HEADER, OHIO, IOWA = make_sheet_rows(at(20), "general", GRID)
PRIMARY_TAB_ROWS = make_sheet_rows(
    at(20), "primary", [[], GRID[1], ["Ohio", "OH", "c"]]
)
VALID_PARTIAL_ROWS = [HEADER, OHIO, *PRIMARY_TAB_ROWS]
ALL_CELLS = [("a", "Learning"), ("b", "Learning"), ("c", None)]


def cells(warehouse: Warehouse) -> list[tuple]:
    return rows(cell_table(warehouse).read(), "cell_value", "col_group")


@pytest.mark.parametrize("step", [1, -1], ids=["group labels last", "second tab last"])
def test_merges_tracker_rows_in_any_delivery_order(given, warehouse, step):
    deliveries = [PRIMARY_TAB_ROWS, [HEADER, OHIO], [OHIO, IOWA], [GROUPS]][::step]
    results = [
        capture_trackers(given(tracker_rows=delivery), warehouse)
        for delivery in deliveries
    ]
    assert results[0].failed and not results[-1].failed
    assert cells(warehouse) == ALL_CELLS


def test_archives_only_phase_tabs_and_deduplicates_rows(given, warehouse):
    capture_trackers(
        given(
            tracker_rows=[*VALID_PARTIAL_ROWS, *make_sheet_rows(at(20), "notes", GRID)]
        ),
        warehouse,
    )
    files_before = list_data_files(Path(warehouse.root), "**/as_of_date=*")
    for redelivered_rows in ([OHIO], []):
        assert not capture_trackers(
            given(tracker_rows=redelivered_rows), warehouse
        ).failed
    assert list_data_files(Path(warehouse.root), "**/as_of_date=*") == files_before
    assert tracker_row_archive(warehouse).table.read().count() == len(
        VALID_PARTIAL_ROWS
    )


def test_newer_read_fully_replaces_older_read_only_when_valid(given, warehouse):
    def capture_and_read(*tracker_rows: dict) -> list:
        capture_trackers(given(tracker_rows=list(tracker_rows)), warehouse)
        return rows(cell_table(warehouse).read(), "cell_value")

    general_rows, primary_rows = (
        make_sheet_rows(at(20, 15), phase, [*GRID[:2], ["Ohio", "OH", phase]])
        for phase in grid.PHASE_TABS
    )
    assert capture_and_read(*VALID_PARTIAL_ROWS, *general_rows) == ["a", "c"]
    assert (
        capture_and_read(*primary_rows)
        == capture_and_read(IOWA)
        == ["general", "primary"]
    )


@pytest.mark.parametrize(
    "step",
    [(Table, "replace_groups"), (IngestionLog, "record")],
    ids=lambda step: step[1],
)
def test_rerun_completes_interrupted_late_delivery(given, warehouse, monkeypatch, step):
    def raise_interrupt(*_) -> None:
        raise KeyboardInterrupt

    capture_trackers(given(tracker_rows=VALID_PARTIAL_ROWS), warehouse)
    late_inputs = given(tracker_rows=[GROUPS, IOWA])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(*step, raise_interrupt)
        capture_trackers(late_inputs, warehouse)
    assert (
        not capture_trackers(late_inputs, warehouse).failed
        and cells(warehouse) == ALL_CELLS
    )


def test_dry_run_includes_archived_rows_without_archiving_new_rows(given, warehouse):
    capture_trackers(given(tracker_rows=PRIMARY_TAB_ROWS), warehouse)
    late_inputs = given(tracker_rows=[HEADER, OHIO])
    assert rows(preview_trackers(late_inputs)["reads"], "status") == ["missing_tab"]
    preview = preview_trackers(late_inputs, warehouse)
    assert rows(preview["reads"], "status") == ["ok"] and rows(
        preview["columns"], "phase"
    ) == ["general", "primary"]
    assert tracker_row_archive(warehouse).table.read().count() == len(PRIMARY_TAB_ROWS)


def test_preserves_cells_when_archived_rows_have_expired(given, warehouse):
    capture_trackers(given(tracker_rows=VALID_PARTIAL_ROWS), warehouse)
    shutil.rmtree(
        Path(tracker_row_archive(warehouse).table.path) / f"as_of_date={make_date(20)}"
    )
    other_workbook_rows = [
        {**row, "workbook_id": 2} for row in (HEADER, IOWA, *PRIMARY_TAB_ROWS)
    ]
    assert not capture_trackers(
        given(
            tracker_rows=[GROUPS, HEADER, IOWA, *PRIMARY_TAB_ROWS, *other_workbook_rows]
        ),
        warehouse,
    ).failed
    assert rows(cell_table(warehouse).read(), "workbook_id", "cell_value") == [
        (1, "a"),
        (1, "c"),
        (2, "b"),
        (2, "c"),
    ]
    assert (
        rows(findings_table(warehouse, "tracker_capture").read(), "kind").count(
            "pages_expired"
        )
        == 1
    )


def test_delivery_summary_reports_completed_reads(spark, tmp_path, warehouse, capsys):
    def deliver(name: str, *tracker_rows: dict) -> list:
        write_table(
            tmp_path / name / "tracker_rows.parquet", "tracker_rows", list(tracker_rows)
        )
        _, summary_df = land_delivery(Inputs(spark, str(tmp_path / name)), warehouse)
        return rows(summary_df, "action", "row_count")

    assert (
        deliver("one", *PRIMARY_TAB_ROWS)
        == rows(build_capture_inventory(warehouse))
        == []
    )
    assert deliver("two", HEADER, OHIO) == [("landed", 2)]
    assert deliver("three", IOWA) == [("extended", 3)]
    assert rows(build_capture_inventory(warehouse)) == [
        ("tracker", "1", make_date(20), at(20), 3)
    ]
    assert (
        main(
            [
                "capture-inventory",
                "--inputs",
                str(tmp_path),
                "--warehouse",
                warehouse.root,
            ],
            spark,
        )
        == 0
    )
    assert "tracker" in capsys.readouterr().out


def test_split_deliveries_match_single_delivery_without_broadcast(
    spark, sample_dir, warehouse, monkeypatch
):
    monkeypatch.setattr(small, "DEFAULT_MAX_ROWS", 1)
    inputs = Inputs(spark, sample_dir)
    tracker_df = inputs.tracker_rows
    for delivery_index in (2, 0, 1):
        is_delivered = (
            pmod(F.hash("workbook_id", "tab", "row_no"), lit(3)) == delivery_index
        )
        capture_trackers(
            inputs.with_frames(tracker_rows=tracker_df.where(is_delivered)), warehouse
        )
    expected_df = grid.unpivot_cells(
        tracker_df, grid.get_daily_accepted_tabs(grid.parse_tab_layouts(tracker_df))
    )
    assert rows(cell_table(warehouse).read(), *expected_df.columns) == rows(expected_df)
