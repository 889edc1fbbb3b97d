"""Tests for the number of bucket partitions per day of tracker cells."""

from pathlib import Path

from pyspark.sql.functions import expr

from muster.jobs import tracker_capture
from muster.jobs.tracker_capture import capture_trackers, cell_table
from muster.plans.trackers import grid
from muster.sources.storage import Warehouse
from tests.builders import at, make_date, rows
from tests.test_across_runs import make_tracker_read

SPARSE_IDS = range(0, 4_000, 100)


def make_tracker_reads(read_at, value: str, workbook_ids=SPARSE_IDS) -> list[dict]:
    return [
        row
        for workbook_id in workbook_ids
        for row in make_tracker_read(read_at, value, workbook_id)
    ]


def count_bucket_dirs(warehouse: Warehouse, day: int) -> int:
    return len(
        list(
            Path(cell_table(warehouse).path).glob(
                f"as_of_date={make_date(day)}/bucket=*"
            )
        )
    )


def test_daily_bucket_count_depends_on_cell_count_not_id_range(
    given, warehouse, monkeypatch
):
    capture_trackers(given(tracker_rows=make_tracker_reads(at(19), "a")), warehouse)
    assert count_bucket_dirs(warehouse, 19) == 8

    monkeypatch.setattr(tracker_capture, "CELLS_PER_BUCKET", 3)
    capture_trackers(
        given(
            tracker_rows=[
                *make_tracker_reads(at(19, 15), "b"),
                *make_tracker_reads(at(20), "c"),
            ]
        ),
        warehouse,
    )
    assert (count_bucket_dirs(warehouse, 19), count_bucket_dirs(warehouse, 20)) == (
        8,
        13,
    )
    assert rows(cell_table(warehouse).read(), "cell_value") == ["b"] * 40 + ["c"] * 40


def test_day_stored_with_max_bucket_count_is_overwritten_in_place(given, warehouse):
    earlier_rows_df = given(
        tracker_rows=make_tracker_reads(at(20), "a", [1_000, 2_000])
    ).tracker_rows
    cells_df = grid.unpivot_cells(
        earlier_rows_df,
        grid.get_daily_accepted_tabs(grid.parse_tab_layouts(earlier_rows_df)),
    )
    cell_table(warehouse).replace_partitions(
        cells_df.withColumn("bucket", expr("pmod(workbook_id div 16, 1024)"))
    )
    capture_trackers(
        given(tracker_rows=make_tracker_reads(at(20, 15), "b", [2_000])), warehouse
    )
    assert rows(cell_table(warehouse).read(), "workbook_id", "cell_value") == [
        (1_000, "a"),
        (2_000, "b"),
    ]
