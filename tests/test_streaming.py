"""Tests that streaming results match batch results despite out-of-order data, restarts and replays."""

from pathlib import Path

import pytest

from muster.operators.small import create_local_df
from muster.sources import merge_log
from muster.sources.inputs import Inputs
from muster.sources.storage import Table
from muster.streaming import (
    latest_records,
    portal_roster,
    pull_landing,
    submission_counts,
)
from muster.streaming.feeding import StreamOptions
from tests.builders import (
    make_account,
    at,
    make_base,
    list_data_files,
    make_date,
    make_pull_page,
    record,
    rows,
    write_table,
)


@pytest.fixture
def inputs(spark, tmp_path) -> Inputs:
    return Inputs(spark, str(tmp_path / "inputs"))


def write_input_batch(inputs: Inputs, table: str, *records: dict) -> None:
    table_dir = Path(inputs.folder) / f"{table}.parquet"
    write_table(
        table_dir / f"{len(list(table_dir.glob('*')))}.parquet", table, list(records)
    )


def test_late_arriving_failed_page_retracts_its_pull(inputs, warehouse):
    def process_batch(*pages: dict) -> list:
        write_input_batch(inputs, "portal_pulls", *pages)
        pull_landing.start_landing(inputs, warehouse).awaitTermination()
        return rows(pull_landing.get_snapshot_table(warehouse).read(), "id")

    assert process_batch(
        make_pull_page(at(20, 12), "id\n2"), make_pull_page(at(20), "id\n9", "OH")
    ) == [2, 9]
    assert process_batch(
        make_pull_page(at(20, 12), "id\n2"), make_pull_page(at(20, 8), "id\n1")
    ) == [2, 2, 9]
    assert process_batch(make_pull_page(at(20, 12), None, error="timeout")) == [1, 9]
    assert process_batch(
        make_pull_page(at(20, 8), None, error="timeout"),
        make_pull_page(at(20), "id\n5", feed="state_shifts"),
    ) == [9]


def test_late_arriving_capture_updates_only_first_synced_at(inputs, warehouse):
    write_input_batch(
        inputs,
        "base_records",
        record("pa", "T", "r1", '{"v": 2}'),
        record("oh", "T", "r1", None),
    )
    write_input_batch(
        inputs,
        "base_records",
        record("pa", "T", "r1", '{"v": 1}', at(9)),
        record("pa", "T", "r2", "{}", at(9)),
    )
    write_input_batch(inputs, "base_records", record("pa", "T", "r1", '{"v": 2}'))
    latest_records.start_latest_records(
        inputs, warehouse, StreamOptions(files_per_batch=1)
    ).awaitTermination()
    assert rows(
        latest_records.get_latest_records_table(warehouse).read(),
        "base_id",
        "record_id",
        "fields",
        "first_synced_at",
    ) == [
        ("oh", "r1", None, at(20)),
        ("pa", "r1", '{"v": 2}', at(9)),
        ("pa", "r2", "{}", at(9)),
    ]


def test_person_missing_from_latest_snapshot_is_inactive(inputs, warehouse):
    def process_batch(*accounts: dict) -> list:
        write_input_batch(inputs, "user_snapshots", *accounts)
        portal_roster.start_roster(inputs, warehouse).awaitTermination()
        return rows(
            portal_roster.live_roster(warehouse),
            "state",
            "source_code",
            "first_seen_date",
            "source_codes_ever",
            "is_active",
        )

    ohio_row = ("OH", None, make_date(9), [], True)
    assert process_batch(
        make_account(19, "ada@x.example", source_code="New"),
        make_account(9, "ada@x.example", "OH"),
    ) == [
        ohio_row,
        ("PA", "New", make_date(19), ["new"], True),
    ]
    assert process_batch(
        make_account(9, "ADA@x.example", source_code="Old", id=7),
        make_account(20, None),
    ) == [
        ohio_row,
        ("PA", "New", make_date(9), ["new", "old"], False),
    ]


def test_record_is_counted_once_across_captures_and_batch_replay(
    inputs, warehouse, monkeypatch
):
    def run_stream() -> list:
        submission_counts.start_counts(inputs, warehouse).awaitTermination()
        return rows(submission_counts.get_count_table(warehouse).read())

    def fail_after_upsert(table: Table, *args) -> None:
        original_upsert(table, *args)
        raise RuntimeError("stopped before the batch was committed")

    original_upsert = Table.upsert
    write_input_batch(
        inputs, "base_sources", make_base("pa", {}), make_base("off", {}, enabled=False)
    )
    write_input_batch(
        inputs,
        "base_records",
        record("pa", "Incident Reports", "r1", {}, at(19)),
        record("off", "Quiz Responses", "q", {}),
    )
    assert run_stream() == [("PA", "incident", at(1), 1)]

    old_created_time = at(1).replace(year=2024)
    write_input_batch(
        inputs,
        "base_records",
        record("pa", "Incident Reports", "r1", {}),
        record("pa", " incident reports", "r2", {}, created_time=at(1, 10, 59)),
        record(
            "pa", "Poll Monitoring Checklist", "c1", {}, created_time=old_created_time
        ),
        record("pa", "Scratch", "s1", {}),
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped before"
    ):
        patch.setattr(Table, "upsert", fail_after_upsert)
        run_stream()
    assert run_stream() == [
        ("PA", "checklist", old_created_time, 1),
        ("PA", "incident", at(1), 2),
    ]


def test_batch_does_not_rewrite_existing_data_files(inputs, warehouse):
    def process_batch(record_id: str) -> set:
        write_input_batch(inputs, "base_records", record("pa", "T", record_id, {}))
        latest_records.start_latest_records(inputs, warehouse).awaitTermination()
        return list_data_files(Path(warehouse.root), "live/latest_records")

    assert process_batch("r1") < process_batch("r2")


def test_merge_log_preserves_rows_across_compaction_and_replays(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(merge_log, "SLOTS", 2)
    log = merge_log.MergeLog(warehouse, "seen", "id int", lambda df: df.distinct())
    for batch_id in (0, 1, 1, 2, 3, 3, 4, 5, 6):
        log.add(create_local_df(spark, [(batch_id,)], "id int"), batch_id)
    assert rows(log.read(), "id") == list(range(7))
    assert len(list(Path(warehouse.path("seen")).glob("*/slot=*"))) == 5


def test_stream_reads_raw_files(inputs, warehouse):
    page_path = Path(
        inputs.folder,
        "portal_pulls/feed=users/state=PA/pulled_at=20261020T100000Z/1.csv",
    )
    page_path.parent.mkdir(parents=True)
    page_path.write_text("id\n1\n2\n")
    pull_landing.start_landing(inputs, warehouse).awaitTermination()
    assert rows(
        pull_landing.get_snapshot_table(warehouse).read(), "pulled_at", "id"
    ) == [(at(20), 1), (at(20), 2)]
