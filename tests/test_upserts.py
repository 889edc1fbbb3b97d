"""Tests for upserting volunteers to destinations: planning, merging, audits and the end-to-end shift sync."""

import json
from pathlib import Path

import pytest

from muster.jobs import destinations
from muster.jobs.report import findings_table
from muster.jobs.shift_sync import ShiftSync, sync_log_table
from muster.plans.upserts import duplicates, queries
from muster.sources.storage import Table
from tests.builders import (
    at,
    make_claim,
    make_date,
    destination,
    make_pull_page,
    record,
    rows,
)


def person(record_id: str, email, synced_at=at(20), **fields) -> dict:
    return record("pa", "People", record_id, {"Email": email, **fields}, synced_at)


def read_stored_fields(warehouse) -> dict[str, dict]:
    stored_rows = rows(
        destinations.merged_table(warehouse).read(), "record_id", "fields"
    )
    assert len(stored_rows) == len(dict(stored_rows))
    return {record_id: json.loads(fields) for record_id, fields in stored_rows}


def test_upsert_plan_matches_keys_exactly_and_skips_ambiguous_keys(spark, given):
    inputs = given(
        base_sources=[destination("pa")],
        base_records=[
            *[person("r1", "one@x.example ")] * 2,
            person("r2", "two@x.example"),
            person("r3", "two@x.example"),
            person("r4", "TWO@x.example"),
            person("r5", "new@x.example", at(19)),
            person("r6", 7),
        ],
        shift_snapshots=[
            make_claim(20, email)
            for email in (
                " one@x.example",
                "two@x.example",
                "Two@x.example",
                "new@x.example",
                "7",
                " ",
            )
        ],
    )
    assert rows(
        queries.upsert_plan(spark, inputs),
        "upsert_key",
        "action",
        "record_id",
        "is_case_variant",
    ) == [
        ("", "skip_blank", None, False),
        ("7", "insert", None, False),
        ("Two@x.example", "insert", None, True),
        ("new@x.example", "insert", None, False),
        ("one@x.example", "update", "r1", False),
        ("two@x.example", "skip_dupe_exact", None, False),
    ]


def test_field_map_without_upsert_key_is_rejected(spark, given, warehouse):
    inputs = given(base_sources=[destination("keyless", email=None)])
    with pytest.raises(ValueError, match="keyless"):
        queries.upsert_plan(spark, inputs)
    with pytest.raises(ValueError, match="keyless"):
        destinations.merge_all(inputs, warehouse)
    with pytest.raises(ValueError, match="keyless"):
        ShiftSync(inputs, warehouse, states=["OH"]).run()
    assert not Path(warehouse.root).exists()


def test_merge_preserves_unmapped_fields_and_inserts_no_duplicates(given, warehouse):
    unmapped_fields = {"County": "Kept", "Rating": 4.5, "Field Reports": ["rep1"]}
    tables = dict(
        base_sources=[
            destination(
                "pa", county=None, state=None, shift_count="Shifts", unknown="Mystery"
            )
        ],
        base_records=[
            person(
                "r1",
                "ada@x.example",
                **unmapped_fields,
                **{"Last Name": "Cleared", "Mystery": "x"}
            ),
            person("r2", None),
        ],
    )
    claims = [
        make_claim(20, "ada@x.example", first_name="Ada", last_name=""),
        make_claim(20, "bo@x.example"),
        make_claim(20, " bo@x.example"),
    ]
    expected = {
        "r1": {
            **unmapped_fields,
            "Email": "ada@x.example",
            "First Name": "Ada",
            "Shifts": "1",
        },
        "r2": {"Email": None},
        "new:bo@x.example": {"Email": " bo@x.example", "Shifts": "1"},
    }
    for current_claims in (claims, claims, claims[:1]):
        destinations.merge_all(
            given(**tables, shift_snapshots=current_claims), warehouse
        )
        assert read_stored_fields(warehouse) == expected

    tables["base_records"].append(person("r9", "bo@x.example", at(21)))
    destinations.merge_all(given(**tables, shift_snapshots=claims[1:]), warehouse)
    assert list(read_stored_fields(warehouse)) == ["r9"]


def test_duplicates_are_listed_and_only_non_colliding_keys_are_normalized(
    spark, given, warehouse
):
    inputs = given(
        base_sources=[destination("pa")],
        base_records=[
            person("r1", "Twin@x.example", **{"Field Reports": ["b", "a"]}),
            person(
                "r2",
                "twin@x.example",
                **{"Field Reports": ["a"], "Checklist Submissions": ["b"]}
            ),
            person("r3", "same@x.example", **{"Field Reports": ["c"]}),
            person("r4", "same@x.example "),
            person("r5", " Solo@x.example", Rating=4),
            person("r6", "fine@x.example"),
            person("r7", " "),
        ],
    )
    assert [
        group[1:] for group in rows(queries.destination_duplicate_audit(spark, inputs))
    ] == [
        ("same@x.example", ["r3", "r4"], 1, True, ["c"], True),
        ("twin@x.example", ["r1", "r2"], 2, False, ["a", "b"], False),
    ]
    rekeyed_df = destinations.rekey_destinations(inputs, warehouse).where(
        "record_id >= 'r4'"
    )
    assert rows(rekeyed_df, "record_id", "new_key", "action") == [
        ("r4", "same@x.example ", "needs_merge"),
        ("r5", "solo@x.example", "rekey"),
        ("r6", "fine@x.example", "keep"),
        ("r7", " ", "no_key"),
    ]
    stored_df = destinations.rekeyed_table(warehouse).read().drop("old_key", "action")
    assert json.loads(dict(rows(stored_df, "record_id", "fields"))["r5"]) == {
        "Email": "solo@x.example",
        "Rating": 4,
    }
    assert rows(duplicates.normalize_record_keys(stored_df), "fields") == rows(
        stored_df, "fields"
    )


def test_backfill_checks_each_day_against_its_as_of_destination_snapshot(
    given, warehouse
):
    duplicate_records = [
        person(record_id, "ada@x.example", at(15)) for record_id in ("r1", "r2")
    ]
    inputs = given(
        base_sources=[destination("pa")],
        base_records=[*duplicate_records, person("r1", "ADA@x.example", at(19))],
        shift_snapshots=[
            make_claim(day, "ada@x.example") for day in (12, 14, 15, 17, 20)
        ],
    )
    for _ in range(2):
        destinations.backfill_key_log(inputs, warehouse, since=make_date(13))
    assert rows(
        destinations.get_recently_flagged(warehouse, make_date(13)),
        "as_of_date",
        "reason",
        "days_flagged",
    ) == [
        (make_date(15), "skipped_dupe_exact", 2),
        (make_date(17), "skipped_dupe_exact", 2),
        (make_date(20), "case_variant", 1),
    ]


@pytest.fixture
def shift_day(given):
    feed = "shift_volunteers"
    return given(
        base_sources=[
            destination("pa"),
            destination("oh", "OH"),
            destination("wi", "WI"),
        ],
        base_records=[person("r1", "ADA@x.example")],
        shift_snapshots=[
            make_claim(19, "bo@x.example", "OH"),
            make_claim(19, "cy@x.example", "WI"),
        ],
        portal_pulls=[
            make_pull_page(at(20), "email\nada@x.example", feed=feed),
            make_pull_page(at(20), "email\n", "OH", feed),
            make_pull_page(at(20), None, "WI", feed, error="timeout"),
        ],
    )


def test_sync_upserts_remaining_targets_when_one_fails(shift_day, warehouse):
    for _ in range(2):
        sync = ShiftSync(shift_day, warehouse)
        assert sync.run().failures == 2
        assert rows(sync.log(), "stage", "scope", "status", "rows_written") == [
            ("pull", "OH", "regressed", 0),
            ("pull", "PA", "ok", 1),
            ("pull", "WI", "failed", None),
            ("upsert", "oh", "ok", 1),
            ("upsert", "pa", "ok", 1),
            ("upsert", "wi", "failed", None),
        ]
        assert list(read_stored_fields(warehouse)) == [
            "new:ada@x.example",
            "new:bo@x.example",
            "r1",
        ]
    assert len(set(rows(sync_log_table(warehouse).read(), "run_at"))) == 2
    assert rows(destinations.get_recently_flagged(warehouse, make_date(13))) == [
        (make_date(20), "pa", "ada@x.example", "case_variant", 1)
    ]


def test_state_filter_skips_other_targets_and_log_write_failure_is_non_fatal(
    shift_day, warehouse, monkeypatch
):
    def fail_on_log_append(table: Table, df) -> None:
        if table.path.startswith(sync_log_table(warehouse).path):
            raise OSError("log storage is down")
        original_append(table, df)

    original_append = Table.append
    monkeypatch.setattr(Table, "append", fail_on_log_append)
    sync = ShiftSync(shift_day, warehouse, states=["OH"])
    assert not sync.run().failed
    assert rows(sync.log(), "status") == ["ok", "regressed", "skipped", "skipped"]
    assert rows(findings_table(warehouse, "shift_sync").read(), "kind") == [
        "log_not_written",
        "regressed",
    ]


def test_landing_only_skips_upserts(shift_day, warehouse):
    sync = ShiftSync(shift_day, warehouse, states=["PA"])
    assert not sync.run(landing_only=True).failed
    assert (
        rows(sync.log(), "stage") == ["pull"]
        and not destinations.merged_table(warehouse).exists()
    )


def test_sync_log_retains_failure_reasons_across_runs(shift_day, warehouse):
    ShiftSync(shift_day, warehouse, states=["WI"]).run()
    ShiftSync(shift_day, warehouse, states=["PA"]).run(landing_only=True)
    assert rows(
        sync_log_table(warehouse).read().dropna(subset="reason"), "scope", "reason"
    ) == [
        ("WI", "no_good_pull: every pull had a failed page"),
        ("wi", "state_not_landed: WI has no good pull today"),
    ]
