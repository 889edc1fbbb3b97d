"""Tests for volunteer roster extracts, the export target registry and event rosters."""

import csv
import json
from pathlib import Path

import pytest

from muster.jobs import volunteer_export
from muster.jobs.event_export import export_events, roster_extracts
from muster.jobs.landed import with_landed_tables
from muster.jobs.report import findings_table
from muster.plans.exports import queries
from muster.plans.exports.registry import MIN_PARTNER_SIZE
from muster.plans.exports.roster import EXPORT_HEADERS
from muster.sources.extracts import ExtractStore
from tests.builders import (
    make_account,
    at,
    make_board,
    make_claim,
    make_date,
    destination,
    make_export_target,
    get_executed_plan,
    rows,
)


def read_extract(
    directory: Path, pattern: str = "extract=roster/*.csv"
) -> list[list[str]]:
    (path,) = directory.glob(pattern)
    with path.open(newline="") as csv_file:
        return list(csv.reader(csv_file))


@pytest.fixture
def partners(given):
    return given(
        user_snapshots=[
            make_account(19, "ada@x.example", id=2, source_code="Alpha"),
            make_account(20, "ADA@x.example", id=2, source_code="beta"),
            make_account(19, "bo@x.example", id=1),
            make_account(20, "cy@x.example", id=None, source_code="ALPHA"),
        ],
        shift_snapshots=[
            make_claim(20, "Ada@x.example"),
            make_claim(20, "ada@x.example", shift_id=2),
            make_claim(20, " ada@x.example"),
        ],
        export_targets=[
            make_export_target("PA"),
            make_export_target("VT"),
            make_export_target("allies", "alpha", "BETA", "Alpha"),
            make_export_target("off", "alpha", enabled=False),
        ],
    )


def test_claimant_email_variants_do_not_duplicate_roster_rows(spark, partners):
    assert rows(
        queries.export_roster(spark, partners),
        "row_no",
        "email",
        "shift_count",
        "active",
        "codes_ever",
    ) == [
        (1, "bo@x.example", 0, "N", []),
        (2, "ADA@x.example", 2, "Y", ["alpha", "beta"]),
        (3, "cy@x.example", 0, "Y", ["alpha"]),
    ]


def test_export_is_idempotent_and_ordered_per_target(partners, warehouse):
    root = Path(warehouse.path("extracts/volunteers"))
    notes_path = root / "target_type=state/target_key=PA/notes.csv"
    notes_path.parent.mkdir(parents=True)
    notes_path.write_text("the partner's\nown file")
    for _ in range(2):
        assert not volunteer_export.export_volunteers(partners, warehouse).failed

    def read_emails(partition_path: str) -> list[str]:
        header, *records = read_extract(root / partition_path)
        assert header == list(EXPORT_HEADERS.values())
        return [record[header.index("Email")] for record in records]

    assert read_emails("target_type=state/target_key=PA") == [
        "bo@x.example",
        "ADA@x.example",
        "cy@x.example",
    ]
    assert read_emails("target_type=source_code/target_key=allies") == [
        "ADA@x.example",
        "cy@x.example",
    ]
    assert read_emails("target_type=state/target_key=VT") == []
    assert not (root / "target_type=source_code/target_key=off").exists()
    assert (
        notes_path.exists()
        and volunteer_export.volunteer_extracts(warehouse).read().count() == 5
    )


def test_unknown_or_disabled_target_keys_raise(partners, warehouse):
    with pytest.raises(ValueError, match="nobody, off"):
        volunteer_export.export_volunteers(
            partners, warehouse, keys=["PA", "off", "nobody"]
        )


def test_one_failing_target_does_not_block_the_others(partners, warehouse, monkeypatch):
    original_write = ExtractStore.write

    def fail_for_allies(store: ExtractStore, df, order) -> set:
        if "allies" in rows(df, "target_key"):
            raise OSError("permission denied")
        return original_write(store, df, order)

    monkeypatch.setattr(ExtractStore, "write", fail_for_allies)
    assert volunteer_export.export_volunteers(partners, warehouse).failures == 1
    assert rows(findings_table(warehouse, "volunteer_export").read(), "scope") == [
        "source_code/allies"
    ]
    assert (
        rows(volunteer_export.volunteer_extracts(warehouse).read(), "target_key")
        == ["PA"] * 3
    )


def test_reports_only_large_external_codes_without_enabled_target(spark, given):
    user_counts = {
        " Big ": MIN_PARTNER_SIZE + 1,
        "off": MIN_PARTNER_SIZE,
        "small": MIN_PARTNER_SIZE - 1,
    }
    user_counts |= dict.fromkeys(
        ["covered", "quiz", "email-fall", "tx-homeorg", " "], MIN_PARTNER_SIZE
    )
    inputs = given(
        user_snapshots=[
            make_account(20, f"{code}{n}", source_code=code)
            for code, count in user_counts.items()
            for n in range(count)
        ]
        * 2,
        export_targets=[
            make_export_target("a", "COVERED"),
            make_export_target("b", "off", enabled=False),
        ],
    )
    assert rows(queries.unregistered_source_codes(spark, inputs)) == [
        ("big", MIN_PARTNER_SIZE + 1, 1),
        ("off", MIN_PARTNER_SIZE, 2),
    ]


def test_default_target_registration_is_idempotent_and_preserves_existing_targets(
    given, warehouse
):
    source_codes = ["Vote Net", "Vote Net", "VOTE NET", "vote_net", "inside", "Quiz"]
    inputs = given(
        user_snapshots=[
            make_account(20, f"p{n}@x.example", source_code=code)
            for n, code in enumerate(source_codes)
        ],
        code_archive=[
            {"source_code": code, "external_flag": "Y"}
            for code in ("vote net", "VOTE_NET", "quiz", "unused")
        ],
        export_targets=[make_export_target("PA", enabled=False)],
    )
    first_run_df = volunteer_export.register_default_targets(inputs, warehouse)
    assert rows(
        first_run_df.where("code IS NOT NULL"), "target_key", "label", "volunteers"
    ) == [
        ("vote-net", "Vote Net", 3),
        ("vote-net", "vote_net", 1),
    ]
    assert (
        rows(
            volunteer_export.register_default_targets(inputs, warehouse).where("is_new")
        )
        == []
    )

    registry_df = with_landed_tables(inputs, warehouse).export_targets
    assert registry_df.count() == 52
    assert rows(
        registry_df.where("target_key IN ('PA', 'vote-net')"), "enabled", "source_codes"
    ) == [
        (False, []),
        (True, ["vote net", "vote_net"]),
    ]


def test_late_arriving_account_with_low_id_shifts_subsequent_rows(spark, given):
    users = [
        make_account(8, None),
        make_account(9, ""),
        *(
            make_account(12, email, id=user_id)
            for user_id, email in ((1, "a"), (5, "b"), (7, "c"))
        ),
        make_account(15, "d", id=9),
        make_account(20, "late", id=3),
    ]
    assert [
        row[1:]
        for row in rows(
            queries.export_row_stability(spark, given(user_snapshots=users))
        )
    ] == [
        (make_date(9), 0, 0, 0, None, True),
        (make_date(12), 0, 3, 0, None, True),
        (make_date(15), 3, 4, 0, None, True),
        (make_date(20), 4, 5, 3, 2, False),
    ]


def test_migration_diff_treats_padded_email_as_unmatched(spark, given):
    users = [
        make_account(20, "Ada@x.example", first_name="", phone_number="100-555-0100"),
        make_account(20, " bo@x.example"),
    ]
    diff = (
        queries.export_migration_diff(spark, given(user_snapshots=users))
        .first()
        .asDict()
    )
    assert {name for name, count in diff.items() if count == 1} == {
        "matched",
        "only_old",
        "only_new",
        "changed_email",
        "changed_first_name",
        "changed_phone_number",
    }


def test_migration_diff_scans_user_history_once(spark, sample_dir):
    plan = get_executed_plan(queries.export_migration_diff(spark, sample_dir))
    assert (
        sum(
            "FileScan" in line and "regional_admin" in line
            for line in plan.splitlines()
        )
        == 1
    )


def test_event_export_writes_roster_and_summary_in_chronological_order(
    given, warehouse
):
    def make_signup(signup_id: int, start, answers, **columns) -> dict:
        form_json = json.dumps(
            [
                {"custom_field_name": name, "text_value": value}
                for name, value in answers
            ]
        )
        return {
            "signup_id": signup_id,
            "event_id": 1,
            "utc_start_date": start,
            "custom_field_values": form_json,
            **columns,
        }

    inputs = given(
        event_signups=[
            make_signup(
                1,
                at(5, 17),
                [
                    ("organization", "No"),
                    ("Organization", "First"),
                    ("Organization", "Second"),
                ],
                email_at_signup="A@x",
            ),
            make_signup(
                2,
                at(5, 14),
                [("Organization", ["list"])],
                user__email_address=" a@x",
                status="CANCELLED",
            ),
            make_signup(
                3,
                None,
                [("Organization", 7)],
                user__email_address="",
                email_at_signup="b@x",
            ),
            {"signup_id": 4, "event_id": 2},
        ]
    )
    for _ in range(2):
        roster_df = export_events(inputs, warehouse, event_id=1)
    assert rows(roster_df, "row_no", "signup_id", "email", "organization") == [
        (1, 3, "", "7"),
        (2, 2, "a@x", None),
        (3, 1, "a@x", "First"),
    ]

    events_dir = Path(warehouse.path("extracts/events"))
    assert [
        partition_dir.name for partition_dir in events_dir.glob("*/event_id=*")
    ] == ["event_id=1"] * 2
    assert [row[8] for row in read_extract(events_dir, "roster/event_id=1/*.csv")] == [
        "organization",
        "7",
        "",
        "First",
    ]
    assert read_extract(events_dir, "summary/event_id=1/*.csv") == [
        ["session_et", "signups", "cancelled", "active", "people"],
        ["", "1", "0", "1", "0"],
        ["2026-10-05 10:00 AM", "1", "1", "0", "1"],
        ["2026-10-05 01:00 PM", "1", "0", "1", "1"],
        ["TOTAL", "3", "1", "2", "1"],
    ]


def test_full_export_overwrites_all_events_and_single_event_export_preserves_others(
    given, warehouse
):
    def export_and_read(signups: list[tuple], event_id: int | None = None) -> list:
        records = [
            dict(zip(["signup_id", "event_id", "family_name_at_signup"], signup))
            for signup in signups
        ]
        export_events(given(event_signups=records), warehouse, event_id)
        return rows(
            roster_extracts(warehouse).read_numbered(),
            "event_id",
            "row_no",
            "last_name",
        )

    export_and_read([(1, 9, "Gone")])
    assert export_and_read([(1, 1, "Lee"), (2, 1, "Abe"), (3, 2, "Ng")]) == [
        (1, 1, "Abe"),
        (1, 2, "Lee"),
        (2, 1, "Ng"),
    ]
    assert export_and_read([(1, 1, "Lee")], event_id=1) == [(1, 1, "Lee"), (2, 1, "Ng")]


def test_state_coverage_reports_data_and_destinations_per_state(spark, given):
    inputs = given(
        user_snapshots=[make_account(9, None), make_account(20, None, "pa")],
        shift_snapshots=[make_claim(9, None)],
        base_sources=[destination("pa"), destination("oh", "OH")],
        board_sources=[make_board(state="OH"), make_board("off", "TX", enabled=False)],
        export_targets=[
            make_export_target("PA"),
            make_export_target("TX", enabled=False),
            make_export_target("OH", "code"),
        ],
    )
    coverage = {
        state: flags for state, *flags in rows(queries.state_coverage(spark, inputs))
    }
    assert len(coverage) == 52
    assert coverage["PA"] == [True, True, True, True, False, True, False, False]
    assert coverage["OH"] == [True, False, False, True, True, False, False, True]
    assert coverage["TX"] == [True, False, False, False, False, False, False, False]
    assert coverage["pa"] == [False, True, False, False, False, False, True, False]
