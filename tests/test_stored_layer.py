"""Tests for accessing the stored layer from other Spark sessions and later applications."""

import subprocess
import sys
from pathlib import Path

import duckdb
import pytest

from muster.cli import main
from muster.crosscheck import build_crosscheck_sql
from muster.functions.sql import SQL_FUNCTIONS
from muster.jobs.portal_landing import sync_users
from muster.jobs.report import findings_table
from muster.jobs.stored_layer import StoredLayer, consumer_roster_match_job
from muster.plans.events.matching import roster_matches
from muster.plans.roster.layer import VIEW_DESCRIPTIONS
from muster.sources.inputs import SCHEMAS, Inputs
from tests.builders import (
    make_account,
    at,
    make_claim,
    make_date,
    make_pull_page,
    make_dirty_copy,
    rows,
)

SAMPLE_VIEWS = ["users_current", "shift_signups"]


@pytest.fixture
def portal(given) -> Inputs:
    return given(
        user_snapshots=[make_account(19, " Ada@x.example")],
        shift_snapshots=[make_claim(19, "ada@x.example", date=make_date(21))],
        portal_pulls=[make_pull_page(at(20), "email\nbo@x.example")],
    )


def test_functions_views_and_descriptions_are_visible_across_sessions(
    spark, portal, warehouse
):
    consumer_session = spark.newSession()
    StoredLayer(warehouse).publish(portal.folder, names=SAMPLE_VIEWS)
    query = """SELECT norm_phone('(555) 010-2030') AS phone FROM global_temp.users_current
        WHERE state = norm_state('Pennsylvania') AND email = norm_email('ADA@x.example')"""
    assert rows(consumer_session.sql(query), "phone") == ["5550102030"]

    descriptions = dict(
        rows(consumer_session.table("interface_definitions"), "name", "description")
    )
    assert descriptions.keys() == {*SAMPLE_VIEWS, *SQL_FUNCTIONS} and all(
        descriptions.values()
    )
    assert (
        descriptions["norm_email"]
        in consumer_session.catalog.getFunction("norm_email").description
    )
    assert "x.example" not in str(rows(consumer_session.table("interface_definitions")))
    assert {
        path.parent.parent.name for path in Path(warehouse.root).rglob("*.parquet")
    } == {"interface_definitions"}


def test_republishing_replaces_only_specified_definitions(spark, portal, warehouse):
    layer = StoredLayer(warehouse)
    layer.publish(portal.folder, make_date(20), SAMPLE_VIEWS)
    layer.publish(portal.folder, make_date(22), ["shift_signups"])
    assert [layer.definitions()[name].run_date for name in SAMPLE_VIEWS] == [
        make_date(20),
        make_date(22),
    ]
    for run_date, is_upcoming in [(make_date(21), True), (None, False)]:
        layer.attach(run_date)
        assert rows(spark.table("shift_signups"), "is_upcoming") == [is_upcoming]


def test_new_application_attaches_by_warehouse_path_and_reads_newly_landed_data(
    portal, warehouse, tmp_path
):
    StoredLayer(warehouse).publish(portal.folder, names=SAMPLE_VIEWS)
    sync_users(portal, warehouse)
    query = "SELECT upper(email) FROM users_current WHERE state = norm_state('pennsylvania')"
    script = f"import sys; sys.path.insert(0, {str(Path(__file__).parents[1])!r}); from muster.cli import main; main()"
    command = [
        sys.executable,
        "-c",
        script,
        "attach",
        "--warehouse",
        warehouse.root,
        "--sql",
        query,
    ]
    assert (
        "BO@X.EXAMPLE"
        in subprocess.run(
            command, cwd=tmp_path, capture_output=True, text=True, timeout=300
        ).stdout
    )


def test_layer_check_reports_missing_or_altered_definitions(
    spark, portal, warehouse, monkeypatch
):
    def run_check(*extra_views: str) -> list[tuple]:
        outcome = layer.check([*SAMPLE_VIEWS, *extra_views])
        findings = rows(
            findings_table(warehouse, "layer_check").read(), "scope", "kind"
        )
        assert outcome.failed == bool(findings)
        return findings

    layer = StoredLayer(warehouse)
    other_session = spark.newSession()
    layer.publish(portal.folder, names=SAMPLE_VIEWS)
    assert run_check() == [] and run_check("sync_health") == [
        ("sync_health", "missing")
    ]

    other_session.table("global_temp.users_current").where(
        "state = 'OH'"
    ).createOrReplaceGlobalTempView("users_current")
    other_session.catalog.dropGlobalTempView("shift_signups")
    other_session.sql(
        "CREATE OR REPLACE FUNCTION norm_email(raw STRING) RETURNS STRING RETURN lower(raw)"
    )
    other_session.sql("DROP FUNCTION norm_phone")
    assert run_check() == [
        ("norm_email", "altered"),
        ("norm_phone", "missing"),
        ("shift_signups", "missing"),
        ("users_current", "altered"),
    ]

    command = ["check-layer", "--warehouse", warehouse.root, "--views", *SAMPLE_VIEWS]
    assert main(command, spark) == 0
    monkeypatch.setitem(VIEW_DESCRIPTIONS, "users_current", "as a later release has it")
    assert main(command, spark) == 1


def test_signup_matches_roster_by_email_across_states(spark, given, warehouse):
    signups = [
        dict(
            user__email_address=" ADA@x.example",
            phone_number_at_signup="+1 555 010 2030",
        ),
        dict(user__email_address=" ", email_at_signup="ada@x.example"),
        dict(email_at_signup="gone@x.example"),
    ]
    inputs = given(
        user_snapshots=[
            make_account(19, "gone@x.example"),
            make_account(20, "ada@x.example"),
            make_account(20, "ada@x.example", "OH", phone_number="555-010-2030"),
        ],
        shift_snapshots=[
            make_claim(20, "ada@x.example", state, date=make_date(21))
            for state in ("OH", "PA")
        ],
        event_signups=[
            dict(signup_id=signup_id, event_id=1, **signup)
            for signup_id, signup in enumerate(signups)
        ],
    )
    StoredLayer(warehouse).publish(inputs.folder, names=["volunteer_roster"])
    assert rows(
        roster_matches(Inputs(spark.newSession(), inputs.folder).event_signups).drop(
            "event_id", "phone"
        )
    ) == [
        (0, "ada@x.example", ["OH", "PA"], True, True, 2),
        (1, None, [], False, False, 0),
        (2, "gone@x.example", ["PA"], False, False, 0),
    ]


def test_roster_matches_agree_with_duckdb_on_full_tables(spark, sample_dir, tmp_path):
    input_dir = make_dirty_copy(sample_dir, tmp_path)
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{input_dir}/{table}.parquet").create_view(table)
        expected = (
            conn.sql(build_crosscheck_sql("roster_matches"))
            .order("signup_id")
            .fetchall()
        )
    assert rows(consumer_roster_match_job(spark, input_dir)) == expected
