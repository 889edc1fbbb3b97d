"""Tests for pulls and crawls whose pages arrive in separate deliveries."""

import random
import shutil
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from muster.cli import main
from muster.crosscheck import build_crosscheck_sql
from muster.jobs.page_delivery import PAGED_SOURCES, land_pages, build_page_inventory
from muster.jobs.portal_landing import pull_archive, snapshot_table, sync_users
from muster.jobs.report import findings_table
from muster.jobs.shift_sync import ShiftSync
from muster.jobs.training_sync import signup_table, sync_trainings
from muster.plans.portal.pulls import CLAIMS_FEED, USERS_FEED
from muster.sources.inputs import SCHEMAS, Inputs
from muster.sources.page_archive import PageArchive
from muster.sources.paths import Note
from muster.sources.stamps import IngestionLog
from muster.sources.storage import SnapshotTable, Warehouse
from tests.builders import (
    make_account,
    make_admin_page,
    at,
    list_data_files,
    make_training_list_html,
    make_pull_page,
    make_roster_html,
    rows,
)


def read_stored_ids(warehouse: Warehouse) -> list[int]:
    return rows(snapshot_table(warehouse, USERS_FEED).read(), "id")


def stop(*_) -> None:
    raise KeyboardInterrupt


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1), (1, 2, 0)], ids=str)
def test_merges_pull_pages_in_any_delivery_order(given, warehouse, order):
    page1, page2, page3, page4 = (
        make_pull_page(at(20), f"id\n{user_id}") for user_id in (1, 2, 3, 4)
    )
    for delivery_index in order:
        assert not sync_users(
            given(portal_pulls=[[page1], [page2, page3], [page4]][delivery_index]),
            warehouse,
        ).failed
    assert read_stored_ids(warehouse) == [1, 2, 3, 4]


def test_deduplicates_pages_and_rewrites_only_affected_partitions(given, warehouse):
    first_page = make_pull_page(at(20), "id\n1\n1")
    late_page = make_pull_page(at(20), "id\n2")
    ohio_pages = [
        make_pull_page(at(20), "id\n8", "OH"),
        make_pull_page(at(19), "id\n9", "OH"),
    ]
    sync_users(given(portal_pulls=[first_page, first_page, *ohio_pages]), warehouse)
    ohio_files_before = list_data_files(
        Path(snapshot_table(warehouse, USERS_FEED).path), "*/state=OH"
    )

    sync_users(
        given(portal_pulls=[first_page, late_page, late_page, *ohio_pages]), warehouse
    )
    assert (
        read_stored_ids(warehouse) == [1, 1, 2, 8, 9]
        and pull_archive(warehouse, USERS_FEED).table.read().count() == 4
    )
    assert (
        list_data_files(Path(snapshot_table(warehouse, USERS_FEED).path), "*/state=OH")
        == ohio_files_before
    )


def test_late_failed_pages_roll_back_to_older_pull_then_seed_rows(given, warehouse):
    def sync_and_read(*pages: dict, **extra_inputs) -> tuple[list, list]:
        sync_users(given(portal_pulls=list(pages), **extra_inputs), warehouse)
        return read_stored_ids(warehouse), rows(
            findings_table(warehouse, "user_sync").read(), "kind"
        )

    assert sync_and_read(
        make_pull_page(at(20, 8), "id\n1"),
        user_snapshots=[make_account(20, "seeded", id=0)],
    ) == ([1], [])
    assert sync_and_read(make_pull_page(at(20, 12), "id\n2")) == ([2], [])
    assert sync_and_read(make_pull_page(at(20, 12), None, error="timeout")) == (
        [1],
        ["pull_withdrawn"],
    )
    assert sync_and_read(make_pull_page(at(20, 12), "id\n3")) == ([1], [])
    assert sync_and_read(make_pull_page(at(20, 8), None, error="timeout")) == (
        [0],
        ["no_good_pull"],
    )
    assert sync_and_read(make_pull_page(at(20, 6), "id\n4")) == ([4], [])


@pytest.mark.parametrize("step", [1, -1], ids=["crawl first", "refetched page first"])
def test_refetched_roster_completes_crawl(given, warehouse, step):
    crawl_pages = [
        make_admin_page("/trainings", make_training_list_html((1, "Basics", 2))),
        make_admin_page(
            "/trainings/1",
            '<a href="/trainings/1/attendees/8"></a><a href="/trainings/1/attendees/9"></a>',
        ),
        make_admin_page(
            "/trainings/1/attendees/8", make_roster_html((101, "email: ada@x.example"))
        ),
        make_admin_page("/trainings/1/attendees/9", None),
    ]
    refetched_pages = [
        make_admin_page(
            "/trainings/1/attendees/9", make_roster_html((102, "email: bo@x.example"))
        )
    ]
    results = [
        sync_trainings(given(training_pages=pages), warehouse)
        for pages in [crawl_pages, refetched_pages][::step]
    ]
    assert (
        rows(signup_table(warehouse).read(), "registration_id") == [101, 102]
        and not results[-1].warnings
    )


@pytest.mark.parametrize(
    "step",
    [
        (PageArchive, "keep"),
        (SnapshotTable, "replace_snapshots"),
        (IngestionLog, "record"),
    ],
)
def test_rerun_recovers_from_interruption_at_any_step(
    given, warehouse, monkeypatch, step
):
    inputs = given(
        user_snapshots=[make_account(20, "seeded", id=0)],
        portal_pulls=[make_pull_page(at(20), "id\n1")],
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(*step, stop)
        sync_users(inputs, warehouse)
    assert not sync_users(inputs, warehouse).failed and read_stored_ids(warehouse) == [
        1
    ]

    sync_users(
        given(portal_pulls=[make_pull_page(at(20), None, error="timeout")]), warehouse
    )
    assert (
        read_stored_ids(warehouse) == [0]
        and not pull_archive(warehouse, USERS_FEED).unfinished()
    )


def test_next_delivery_completes_interrupted_runs(given, warehouse, monkeypatch):
    sync_users(given(portal_pulls=[make_pull_page(at(20, 8), "id\n1")]), warehouse)
    for step, page in [
        ((IngestionLog, "record"), make_pull_page(at(20, 12), "id\n2")),
        ((SnapshotTable, "replace_snapshots"), make_pull_page(at(19), "id\n3", "OH")),
    ]:
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(*step, stop)
            sync_users(given(portal_pulls=[page]), warehouse)
    assert read_stored_ids(warehouse) == [2]

    sync_users(
        given(portal_pulls=[make_pull_page(at(20, 12), None, error="timeout")]),
        warehouse,
    )
    assert read_stored_ids(warehouse) == [1, 3]


def test_preserves_snapshot_when_archived_pages_have_expired(given, warehouse):
    sync_users(given(portal_pulls=[make_pull_page(at(20), "id\n1")]), warehouse)
    shutil.rmtree(
        Path(pull_archive(warehouse, USERS_FEED).table.path) / "as_of_date=2026-10-20"
    )
    late_pages = [
        make_pull_page(at(20), "id\n2"),
        make_pull_page(at(20), "id\n3"),
        make_pull_page(at(20), "id\n4", "OH"),
    ]
    assert sync_users(
        given(portal_pulls=late_pages), warehouse
    ).warnings == 1 and read_stored_ids(warehouse) == [1, 4]


def test_shift_sync_derives_pull_status_from_all_pages(given, warehouse):
    def sync_and_read_log(body: str | None, **columns) -> list:
        sync = ShiftSync(
            given(
                portal_pulls=[
                    make_pull_page(at(20), body, feed=CLAIMS_FEED.name, **columns)
                ]
            ),
            warehouse,
        )
        sync.run(landing_only=True)
        return rows(sync.log(), "status", "rows_written")

    assert [sync_and_read_log("shift_id\n1\n2"), sync_and_read_log("shift_id\n")] == [
        [("ok", 2)]
    ] * 2
    assert [
        sync_and_read_log(None, error="timeout"),
        sync_and_read_log("shift_id\n3"),
    ] == [[("failed", None)]] * 2


def test_truncated_note_falls_back_to_previous_value(spark, tmp_path):
    note = Note(spark, str(tmp_path / "note"))
    assert note.read() is None
    note.write(["first"])
    (tmp_path / "note.0").write_text('{"number": 2, "value": ["sec')
    assert note.read() == ["first"]
    note.write({"é": 3})
    assert note.read() == {"é": 3}


def test_split_deliveries_match_single_delivery(spark, sample_dir, warehouse, capsys):
    assert (
        main(
            ["land-pages", "--inputs", sample_dir, "--warehouse", warehouse.root], spark
        )
        == 1
    )
    inputs = Inputs(spark, sample_dir)
    incremental_warehouse = Warehouse.scratch(spark)
    for delivery_index in random.Random(0).sample(range(3), 3):
        is_delivered = pmod(F.hash("page_id"), lit(3)) == delivery_index
        page_dfs = {
            table: getattr(inputs, table).where(is_delivered)
            for table in ("portal_pulls", "training_pages")
        }
        land_pages(inputs.with_frames(**page_dfs), incremental_warehouse)
    for source in PAGED_SOURCES.values():
        assert rows(source.stored(incremental_warehouse).read()) == rows(
            source.stored(warehouse).read()
        )

    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected_sizes = {
            row[:3]: row[3:]
            for row in conn.sql(build_crosscheck_sql("landed_day_sizes")).fetchall()
        }
    inventory = rows(build_page_inventory(incremental_warehouse))
    assert [row[4:] for row in inventory] == [
        expected_sizes.get(row[:3], (0, 0)) for row in inventory
    ]
    pulls_df = inputs.portal_pulls.where(
        col("feed").isin(USERS_FEED.name, CLAIMS_FEED.name)
    )
    assert (
        sum(row[3] for row in inventory)
        == pulls_df.count() + inputs.training_pages.count()
    )

    assert (
        main(
            ["page-inventory", "--inputs", sample_dir, "--warehouse", warehouse.root],
            spark,
        )
        == 0
    )
    assert "shift_volunteers" in capsys.readouterr().out
