"""Tests for portal pull ingestion, undated feed tables, the daily run and the CLI."""

from pathlib import Path

import pytest

from muster.cli import main
from muster.jobs import daily, feed_tables
from muster.jobs.portal_landing import land_shifts, snapshot_table, sync_users
from muster.jobs.report import Outcome, findings_table
from muster.plans.portal.pulls import CLAIMS_FEED, USERS_FEED
from muster.sources.storage import SnapshotTable
from tests.builders import (
    make_account,
    at,
    make_board,
    make_date,
    destination,
    make_export_target,
    make_pull_page,
    rows,
    task,
)


@pytest.fixture
def morning(given):
    return given(
        user_snapshots=[
            make_account(19, "yesterday"),
            *(
                make_account(20, f"stored {state}", state)
                for state in ("PA", "OH", "WI")
            ),
        ],
        portal_pulls=[
            make_pull_page(at(20, 8), "id,email\n1,superseded"),
            make_pull_page(at(20, 9), 'extra,email,id\nx,"a,b", 7\nx,,seven'),
            make_pull_page(at(20, 9), "email\n pad \n pad "),
            make_pull_page(at(20, 10), "id,email\n1,half a pull"),
            make_pull_page(at(20, 10), None, error="timeout"),
            make_pull_page(at(20), '{"errors": "not found"}', "OH"),
            make_pull_page(at(20), None, "WI", error="timeout"),
        ],
        export_targets=[make_export_target("PA")],
    )


def test_snapshot_is_overwritten_on_success_cleared_on_empty_pull_and_preserved_on_failure(
    morning, warehouse
):
    for _ in range(2):
        assert sync_users(morning, warehouse) == Outcome("user_sync", failures=1)
        assert rows(
            snapshot_table(warehouse, USERS_FEED).read(), "state", "email", "id", "role"
        ) == [
            ("PA", "", None, None),
            ("PA", " pad ", None, None),
            ("PA", " pad ", None, None),
            ("PA", "a,b", 7, None),
            ("PA", "yesterday", None, None),
            ("WI", "stored WI", None, None),
        ]
    assert rows(findings_table(warehouse, "user_sync").read(), "scope") == [
        "WI 2026-10-20"
    ]
    assert (
        Path(warehouse.path("user_snapshots")) / "as_of_date=2026-10-20" / "state=PA"
    ).is_dir()


def test_write_failure_for_one_state_does_not_block_the_others(
    morning, warehouse, monkeypatch
):
    original_replace = SnapshotTable.replace_snapshots

    def fail_for_ohio(table: SnapshotTable, df, snapshots) -> None:
        if (make_date(20), "OH") in snapshots:
            raise OSError("quota exceeded")
        original_replace(table, df, snapshots)

    monkeypatch.setattr(SnapshotTable, "replace_snapshots", fail_for_ohio)
    assert sync_users(morning, warehouse, states=["OH", "PA"]).failures == 1
    emails = rows(snapshot_table(warehouse, USERS_FEED).read(), "email")
    assert "stored OH" in emails and "a,b" in emails and "stored PA" not in emails


def test_claims_are_cast_to_schema_and_partitioned_by_utc_pull_date(given, warehouse):
    body = "shift_id,date,start_time,inserted_at\n5,2026-11-03, 07:00:00,\nx,11/03/2026,7am,soon"
    assert not land_shifts(
        given(
            portal_pulls=[make_pull_page(at(19, 23, 59), body, feed=CLAIMS_FEED.name)]
        ),
        warehouse,
    ).failed
    assert rows(
        snapshot_table(warehouse, CLAIMS_FEED).read(),
        "as_of_date",
        "shift_id",
        "date",
        "start_time",
        "inserted_at",
    ) == [
        (make_date(19), None, None, None, "soon"),
        (make_date(19), 5, make_date(3).replace(month=11), "07:00:00", ""),
    ]


def test_each_source_code_variant_has_an_independently_overwritten_extract(
    given, warehouse
):
    codes = ["abc", "ABC", "abc ", "../a/b:c", "é" * 300, ""]
    initial_inputs = given(
        portal_pulls=[
            make_pull_page(
                at(19),
                "id,source_code\n" + "".join(f"1,{code}\n" for code in codes) + "2",
            )
        ]
    )
    feed_tables.fan_out_feeds(initial_inputs, warehouse)
    updated_inputs = given(
        portal_pulls=[make_pull_page(at(20), "id,source_code\n1,abc\n2,abc\nx,abc")]
    )
    counts_df = feed_tables.fan_out_feeds(updated_inputs, warehouse)

    counts_by_code = {
        key: counts
        for key, *counts in rows(counts_df.where("kind = 'source_users'").drop("kind"))
    }
    assert counts_by_code == {**dict.fromkeys(codes, [1, 1]), "abc": [3, 2], "": [2, 2]}
    assert rows(counts_df.where("kind <> 'source_users'")) == [
        ("all_users", "all", 3, 2),
        ("state_users", "PA", 3, 2),
    ]


def test_reload_claims_preserves_existing_table_when_pull_is_empty(given, warehouse):
    def reload(body: str) -> list:
        pulls = [
            make_pull_page(at(20), body, feed=CLAIMS_FEED.name),
            make_pull_page(at(20), "shift_id\n9", "TX", CLAIMS_FEED.name),
        ]
        inputs = given(
            base_sources=[destination("one"), destination("two")], portal_pulls=pulls
        )
        return rows(feed_tables.reload_claims(inputs, warehouse).read(), "shift_id")

    assert [reload("shift_id\n1\n1"), reload("shift_id\n2"), reload("shift_id\n")] == [
        [1, 1],
        [2],
        [2],
    ]


def test_restart_reruns_only_incomplete_or_stale_jobs(given, warehouse, monkeypatch):
    calls = []

    def make_step(name: str, failures: int = 0, crashes_once: bool = False):
        def run(*_) -> tuple[Outcome, int]:
            calls.append(name)
            if crashes_once and calls.count(name) == 1:
                raise RuntimeError("lost the cluster")
            return Outcome(name, failures), 5

        return run

    steps = {
        "a": make_step("a", failures=2),
        "b": make_step("b", crashes_once=True),
        "c": make_step("c"),
        "d": make_step("d"),
    }
    monkeypatch.setattr(daily, "STEPS", steps)
    monkeypatch.setattr(daily, "DEPENDENTS", {"b": ["d"]})
    inputs = given()

    assert daily.run_day(inputs, warehouse, stop_after="c").failed
    assert rows(daily.summarize_day(warehouse, make_date(20)), "job", "status") == [
        ("a", "partial"),
        ("b", "failed"),
    ]
    assert daily.run_day(inputs, warehouse).failures == 1
    assert not daily.run_day(inputs, warehouse, jobs=["d"]).failed
    assert calls == ["a", "b", "c", "b", "c", "d", "d"]
    assert rows(daily.summarize_day(warehouse, make_date(20)), "step_no", "status") == [
        (1, "partial"),
        (2, "ok"),
        (3, "ok"),
        (4, "ok"),
    ]

    calls.clear()
    steps["b"] = make_step("b")
    daily.run_day(inputs, warehouse, jobs=["b"])
    daily.run_day(inputs, warehouse)
    assert calls == ["b", "d"]


def test_cli_commands_read_tables_written_by_earlier_commands(
    spark, morning, warehouse, capsys
):
    def run_cli(*args: str) -> int:
        return main(
            [*args, "--inputs", morning.folder, "--warehouse", warehouse.root], spark
        )

    assert run_cli("sync-users", "--states", "pa") == 0
    assert run_cli("sync-users") == 1
    assert (
        run_cli("daily", "--run-date", "2026-10-20", "--jobs", "volunteer_export_job")
        == 0
    )
    assert rows(daily.summarize_day(warehouse, make_date(20)), "row_count") == [3]

    assert run_cli("query", "users_current", "--save") == 0
    assert rows(warehouse.versioned("reports/users_current").read(), "email") == [
        "a,b",
        "pad",
        "stored wi",
    ]
    assert (
        run_cli(
            "publish",
            "--views",
            "users_current",
            "--sql",
            "SELECT upper(email) FROM users_current",
        )
        == 0
    )
    assert "STORED WI" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="2"):
        run_cli("export-volunteers", "--run-date", "2026-10-20", "--targets", "nobody")
    assert "not enabled export targets: nobody" in capsys.readouterr().err


def test_dry_run_writes_nothing_and_masks_contact_details(
    spark, given, warehouse, capsys
):
    inputs = given(
        board_sources=[make_board()],
        board_captures=[task(at(20), "t1", name="Ada Lee", notes="ada@x.example")],
    )
    for command in ("capture-boards", "capture-trackers"):
        assert (
            main(
                [
                    command,
                    "--dry-run",
                    "--inputs",
                    inputs.folder,
                    "--warehouse",
                    warehouse.root,
                ],
                spark,
            )
            == 0
        )
    stdout = capsys.readouterr().out
    assert "A.. L.." in stdout and "ad***@***" in stdout and "ada@" not in stdout
    assert not Path(warehouse.root).exists()
