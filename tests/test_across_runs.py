"""Cross-run invariants: late-arriving captures, idempotent reruns, failed writes and published views."""

from pathlib import Path

import pytest

from muster.cli import main
from muster.jobs import daily, delivery, destinations
from muster.jobs.base_capture import BaseCapture, history_table
from muster.jobs.board_capture import capture_boards, task_table
from muster.jobs.landed import with_landed_tables
from muster.jobs.portal_landing import land_shifts, snapshot_table, sync_users
from muster.jobs.publish import publish
from muster.jobs.tracker_capture import capture_trackers, cell_table
from muster.operators import small
from muster.plans.portal.pulls import CLAIMS_FEED, USERS_FEED
from muster.sources.inputs import Inputs
from muster.sources.storage import SnapshotTable
from tests.builders import (
    at,
    make_base,
    make_board,
    list_data_files,
    make_date,
    destination,
    make_export_target,
    make_project,
    make_pull_page,
    record,
    rows,
    make_sheet_rows,
    task,
    write_table,
)


def make_tracker_read(read_at, value: str, workbook_id: int = 1) -> list[dict]:
    grid = [[], ["State", "Abbrev", "Quiz"], ["Ohio", "OH", value]]
    return [
        *make_sheet_rows(read_at, "general", grid, workbook_id),
        *make_sheet_rows(read_at, "primary", [[], ["State"], ["Ohio"]], workbook_id),
    ]


# Source name -> (job, input builder taking a timestamp and a value, reader for the stored values).
SOURCES = {
    "users": (
        sync_users,
        lambda timestamp, value: dict(
            portal_pulls=[make_pull_page(timestamp, f"email\n{value}")]
        ),
        lambda warehouse: rows(snapshot_table(warehouse, USERS_FEED).read(), "email"),
    ),
    "claims": (
        land_shifts,
        lambda timestamp, value: dict(
            portal_pulls=[
                make_pull_page(timestamp, f"email\n{value}", feed=CLAIMS_FEED.name)
            ]
        ),
        lambda warehouse: rows(snapshot_table(warehouse, CLAIMS_FEED).read(), "email"),
    ),
    "boards": (
        capture_boards,
        lambda timestamp, value: dict(
            board_sources=[make_board()], board_captures=[task(timestamp, value)]
        ),
        lambda warehouse: rows(task_table(warehouse).read(), "task_gid"),
    ),
    "trackers": (
        capture_trackers,
        lambda timestamp, value: dict(tracker_rows=make_tracker_read(timestamp, value)),
        lambda warehouse: rows(cell_table(warehouse).read(), "cell_value"),
    ),
    "bases": (
        lambda inputs, warehouse: BaseCapture(inputs, warehouse).run(),
        lambda timestamp, value: dict(
            base_sources=[make_base("pa", {"T": []})],
            base_records=[record("pa", "T", value, {}, timestamp)],
        ),
        lambda warehouse: rows(history_table(warehouse).read(), "record_id"),
    ),
}


@pytest.mark.parametrize("source", SOURCES)
def test_stale_or_replayed_capture_does_not_overwrite_latest(given, warehouse, source):
    job, make_tables, read_stored = SOURCES[source]
    older = given(**make_tables(at(20, 9), "older"))
    newer = given(**make_tables(at(20, 15), "newer"))
    job(older, warehouse)
    job(newer, warehouse)
    files = list_data_files(Path(warehouse.root), "*/as_of_date=*")
    for replayed_inputs in (newer, older):
        assert not job(replayed_inputs, warehouse).failed
    assert (
        read_stored(warehouse) == ["newer"]
        and list_data_files(Path(warehouse.root), "*/as_of_date=*") == files
    )
    if source == "bases":
        assert rows(
            BaseCapture(older, warehouse).stored_tables()["pa__t"], "_record_id"
        ) == ["newer"]


def test_empty_pull_is_kept_extended_by_late_page_and_invalidated_by_failed_page(
    given, warehouse
):
    def sync_and_read_ids(*pages: dict) -> list:
        sync_users(given(portal_pulls=list(pages)), warehouse)
        return rows(snapshot_table(warehouse, USERS_FEED).read(), "id")

    earlier_page = make_pull_page(at(20, 8), "id\n1")
    empty_page = make_pull_page(at(20, 12), "id\n")
    assert sync_and_read_ids(empty_page) == sync_and_read_ids(earlier_page) == []
    assert sync_and_read_ids(empty_page, make_pull_page(at(20, 12), "id\n2")) == [2]
    assert sync_and_read_ids(
        earlier_page, empty_page, make_pull_page(at(20, 12), None, error="timeout")
    ) == [1]


@pytest.mark.parametrize("step", [1, -1], ids=["in order", "reversed"])
def test_partial_deliveries_of_base_run_are_merged(given, warehouse, step):
    for record_ids in [["r1"], ["r2", "r3"], ["r3", "r4"]][::step]:
        records = [record("pa", "T", record_id, {}) for record_id in record_ids]
        capture = BaseCapture(
            given(base_sources=[make_base("pa", {"T": []})], base_records=records),
            warehouse,
        )
        assert not capture.run(with_views=False).failed
    typed_table_ids = rows(capture.stored_tables()["pa__t"], "_record_id")
    assert (
        rows(history_table(warehouse).read(), "record_id")
        == typed_table_ids
        == ["r1", "r2", "r3", "r4"]
    )


@pytest.mark.parametrize("step", [1, -1], ids=["in order", "reversed"])
def test_partial_deliveries_of_board_capture_are_merged(given, warehouse, step):
    for captures in [
        [task(at(20), "t1")],
        [task(at(20), "t2"), make_project(at(20), name="Pipeline")],
    ][::step]:
        assert not capture_boards(
            given(board_sources=[make_board()], board_captures=captures), warehouse
        ).failed
    assert rows(task_table(warehouse).read(), "task_gid", "project_name") == [
        ("t1", "Pipeline"),
        ("t2", "Pipeline"),
    ]


def test_board_is_reprocessed_when_config_changes(given, warehouse):
    for stage_order in (["New"], ["Lead", "New"]):
        captures = [task(at(20), "t1", stage="New")]
        capture_boards(
            given(
                board_sources=[make_board(stage_order=stage_order)],
                board_captures=captures,
            ),
            warehouse,
        )
    assert rows(task_table(warehouse).read(), "stage_order") == [1]


def test_snapshots_exceeding_driver_collect_limit_are_landed_in_batches(
    given, warehouse, monkeypatch
):
    monkeypatch.setattr(small, "MAX_COLLECTED_ROWS", 3)
    snapshot_keys = [(day, state) for day in (17, 18, 19, 20) for state in ("OH", "PA")]
    assert not sync_users(
        given(
            portal_pulls=[
                make_pull_page(at(day), "id\n1", state) for day, state in snapshot_keys
            ]
        ),
        warehouse,
    ).failed
    assert rows(
        snapshot_table(warehouse, USERS_FEED).read(), "as_of_date", "state"
    ) == [(make_date(day), state) for day, state in snapshot_keys]


def test_workbook_update_does_not_rewrite_other_buckets(given, warehouse):
    capture_trackers(
        given(
            tracker_rows=[
                *make_tracker_read(at(20), "a"),
                *make_tracker_read(at(20), "b", 100),
            ]
        ),
        warehouse,
    )
    other_bucket_files = list_data_files(Path(cell_table(warehouse).path), "*/bucket=6")
    capture_trackers(given(tracker_rows=make_tracker_read(at(20, 15), "c")), warehouse)
    assert rows(cell_table(warehouse).read(), "cell_value") == ["b", "c"]
    assert (
        list_data_files(Path(cell_table(warehouse).path), "*/bucket=6")
        == other_bucket_files
    )


def test_undelivered_base_keeps_destination_records(spark, given, warehouse):
    def sync_and_read_records(day: int, **tables) -> list:
        pulls = [make_pull_page(at(day), "email\nada@x.example", feed=CLAIMS_FEED.name)]
        inputs = given(
            base_sources=[destination("pa", state=None)], portal_pulls=pulls, **tables
        )
        path_args = ["--inputs", inputs.folder, "--warehouse", warehouse.root]
        assert (
            main(["sync-shifts", "--run-date", str(make_date(day)), *path_args], spark)
            == 0
        )
        return rows(destinations.merged_table(warehouse).read(), "record_id", "fields")

    expected = [
        ("r1", '{"Rating":4,"Email":"ada@x.example"}'),
        ("r2", '{"Email":"bo@x.example"}'),
    ]
    assert (
        sync_and_read_records(
            19, base_records=[record("pa", "People", *row, at(19)) for row in expected]
        )
        == expected
    )
    assert sync_and_read_records(20) == expected


def test_restart_reruns_failed_write_and_downstream_export(
    given, warehouse, monkeypatch
):
    def raise_quota_error(*_) -> None:
        raise OSError("quota exceeded")

    def read_ledger() -> list:
        return rows(
            daily.summarize_day(warehouse, make_date(20)),
            "job",
            "status",
            "row_count",
            "failed_scopes",
        )

    monkeypatch.setattr(
        daily,
        "STEPS",
        {job: daily.STEPS[job] for job in ("user_sync_job", "volunteer_export_job")},
    )
    inputs = given(
        portal_pulls=[make_pull_page(at(20), "email\nada@x.example")],
        export_targets=[make_export_target("PA")],
    )
    with monkeypatch.context() as patch:
        patch.setattr(SnapshotTable, "replace_snapshots", raise_quota_error)
        assert daily.run_day(inputs, warehouse).failed
    assert read_ledger() == [
        ("user_sync_job", "failed", 0, 0),
        ("volunteer_export_job", "ok", 0, 0),
    ]
    assert not daily.run_day(inputs, warehouse).failed
    assert read_ledger() == [
        ("user_sync_job", "ok", 1, 0),
        ("volunteer_export_job", "ok", 1, 0),
    ]


def test_invalid_base_key_fails_daily_run_without_rejecting_delivery(given, warehouse):
    inputs = given(base_sources=[make_base("Bad Key", {"T": []})])
    assert daily.run_day(inputs, warehouse, jobs=["base_capture_job"]).failed
    assert rows(
        daily.summarize_day(warehouse, make_date(20)), "status", "failed_scopes"
    ) == [("ok", 0)]


def test_published_views_refresh_in_all_sessions_after_each_landing(
    spark, given, warehouse
):
    def sync_and_read_views(pulled_at, email: str) -> list:
        sync_users(
            given(portal_pulls=[make_pull_page(pulled_at, f"email\n{email}")]),
            warehouse,
        )
        views = [
            spark.table("users_current"),
            spark.newSession().table("global_temp.users_current"),
        ]
        return [rows(view, "email") for view in views]

    publish(with_landed_tables(given(), warehouse), names=["users_current"])
    assert sync_and_read_views(at(19), "first") == [["first"]] * 2
    assert sync_and_read_views(at(20), "next day") == [["next day"]] * 2
    assert sync_and_read_views(at(20, 18), "same day") == [["same day"]] * 2


@pytest.mark.parametrize(
    "source, view, column",
    [
        ("claims", "shift_signups", "email"),
        ("boards", "board_current", "task_gid"),
        ("trackers", "tracker_cells_parsed", "note"),
        ("bases", "records_latest", "record_id"),
    ],
)
def test_source_view_refreshes_in_another_session_after_job_runs(
    spark, given, warehouse, source, view, column
):
    job, make_tables, _ = SOURCES[source]
    registries = {
        table: content
        for table, content in make_tables(at(20), "").items()
        if table.endswith("_sources")
    }
    publish(with_landed_tables(given(**registries), warehouse), names=[view])
    for hour, value in [(9, "first"), (15, "rerun")]:
        job(given(**make_tables(at(20, hour), value)), warehouse)
        assert rows(spark.newSession().table(f"global_temp.{view}"), column) == [value]


def test_delivery_is_summarized_and_failure_log_persists_across_deliveries(
    spark, tmp_path, warehouse
):
    def land_and_summarize(delivery_name: str, *pages: dict) -> list:
        write_table(
            tmp_path / delivery_name / "portal_pulls.parquet",
            "portal_pulls",
            list(pages),
        )
        _, summary_df = delivery.land_delivery(
            Inputs(spark, str(tmp_path / delivery_name)), warehouse
        )
        return rows(summary_df, "scope", "action", "stored_at", "row_count")

    initial_pages = [
        make_pull_page(at(20), "id\n1\n1", state) for state in ("OH", "PA", "WI")
    ]
    failed_page = make_pull_page(at(20, 11), None, error="timeout")
    assert land_and_summarize("one", *initial_pages, failed_page) == [
        (state, "landed", at(20), 2) for state in ("OH", "PA", "WI")
    ]
    assert land_and_summarize(
        "two",
        initial_pages[0],
        make_pull_page(at(20, 12), "id\n"),
        make_pull_page(at(20, 8), "id\n7", "WI"),
    ) == [
        ("OH", "unchanged", at(20), 2),
        ("PA", "replaced", at(20, 12), 0),
        ("WI", "stale", at(20), 2),
    ]
    assert land_and_summarize("three", make_pull_page(at(20), "id\n5", "OH")) == [
        ("OH", "extended", at(20), 3)
    ]
    assert rows(delivery.failure_log_table(warehouse).read(), "kind", "detail") == [
        ("pull_failed", "timeout")
    ]
