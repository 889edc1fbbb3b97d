"""Tests for parsing training pages and landing their signups."""

from datetime import datetime

import pytest

from muster.jobs.report import findings_table
from muster.jobs.training_sync import signup_table, sync_trainings
from muster.plans.trainings import queries
from tests.builders import (
    make_account,
    make_admin_page,
    make_date,
    make_training_list_html,
    only,
    make_roster_html,
    rows,
)


@pytest.fixture
def crawl() -> list[dict]:
    return [
        make_admin_page(
            "/trainings",
            make_training_list_html(
                (1, "Basics", 2),
                (2, "Self &amp; paced", 1),
                (3, "Lost", 0),
                ("new", "New", 0),
            ),
        ),
        make_admin_page(
            "/trainings/1",
            '<a href="/trainings/1/attendees/11"></a><a href="/trainings/1/attendees/9"></a>',
        ),
        make_admin_page(
            "/trainings/1/attendees",
            make_roster_html((100, "email: ignored@x.example")),
        ),
        make_admin_page(
            "/trainings/1/attendees/9",
            make_roster_html((101, "email: stale@x.example")),
        ),
        make_admin_page(
            "/trainings/1/attendees/9",
            make_roster_html(
                (102, "Email: Ada@x.example", "sign up date: 2026-10-10T08:00:00")
            ),
        ),
        make_admin_page("/trainings/1/attendees/11", None),
        make_admin_page(
            "/trainings/2",
            "<dt>Role ID</dt><dd>1</dd><dt>role <b>id</b></dt><dd> 7 </dd><dt>Host email</dt><dd>",
        ),
        make_admin_page(
            "/trainings/2/attendees", make_roster_html((103, "email: bo@x.example"))
        ),
        make_admin_page(
            "/trainings/3/attendees", make_roster_html((104, "email: orphan@x.example"))
        ),
    ]


def test_catalog_joins_each_listed_training_to_its_show_page(spark, given, crawl):
    catalog_df = queries.training_catalog(spark, given(training_pages=crawl))
    assert rows(
        catalog_df,
        "training_id",
        "training_name",
        "has_show_page",
        "role_id",
        "host_email",
        "schedule_ids",
    ) == [
        (1, "Basics", True, None, None, [9, 11]),
        (2, "Self & paced", True, 7, None, []),
        (3, "Lost", False, None, None, []),
    ]


def test_attendee_lines_are_split_on_first_colon(spark, given):
    lines = [
        "<b>Start Time</b> : 09:00:00",
        "end time: 25:00:00",
        "status: attending",
        "status: cancelled",
        "role: Captain",
        "role:",
        "email",
        "date: 2026-10-12 (Monday)",
        "sign up date: 2026-10-01T23:00:00-05:00",
    ]
    inputs = given(
        training_pages=[
            make_admin_page("/trainings/5/attendees", make_roster_html(("", *lines)))
        ]
    )
    assert rows(queries.training_roster_entries(spark, inputs)) == [
        (
            make_date(20),
            "PA",
            5,
            None,
            1,
            None,
            None,
            None,
            "CANCELLED",
            None,
            make_date(12),
            "09:00:00",
            None,
            datetime(2026, 10, 1, 23),
        )
    ]


def test_missing_roster_is_reported_as_mismatch(spark, given, crawl):
    counts_df = queries.training_count_reconciliation(
        spark, given(training_pages=crawl)
    )
    assert rows(
        counts_df,
        "training_id",
        "captured",
        "rosters_expected",
        "rosters_found",
        "status",
    ) == [
        (1, 1, 2, 1, "mismatch"),
        (2, 1, 1, 1, "match"),
        (3, 0, 0, 0, "no_show_page"),
    ]


def test_registrations_without_id_are_deduplicated_only_if_identical(spark, given):
    roster_html = make_roster_html(
        (7, "status: a"),
        (7, "status: b"),
        ("", "email: x"),
        ("", "email: x"),
        ("", "email: y"),
    )
    pages = [
        make_admin_page("/trainings?page=1", make_training_list_html((1, "Basics", 5))),
        make_admin_page("/trainings/1", ""),
        make_admin_page("/trainings/1/attendees", roster_html),
    ]
    signups_df = queries.training_signups_current(spark, given(training_pages=pages))
    assert rows(signups_df, "registration_id", "email", "status") == [
        (None, "x", None),
        (None, "y", None),
        (7, None, "B"),
    ]


def test_inferred_course_date_lags_actual_signup(spark, given, crawl):
    users = [
        make_account(9, "ada@x.example", training=" ,"),
        make_account(12, "ADA@x.example", training="Basics, Basics"),
    ]
    inferred = only(
        queries.training_date_inference(
            spark, given(training_pages=crawl, user_snapshots=users)
        )
    )
    assert (inferred["first_listed"], inferred["is_floor"], inferred["lag_days"]) == (
        make_date(12),
        False,
        2,
    )


def test_sync_reports_gaps_and_clears_state_snapshot_with_no_signups(
    given, warehouse, crawl
):
    inputs = given(
        training_pages=[
            *crawl,
            *(
                {**page, "state": "OH", "page_id": page["page_id"] + 10**6}
                for page in crawl
            ),
        ]
    )
    assert not sync_trainings(inputs, warehouse, states=["PA"]).failed
    assert rows(signup_table(warehouse).read(), "state", "registration_id") == [
        ("PA", 102),
        ("PA", 103),
    ]
    assert rows(findings_table(warehouse, "training_sync").read(), "kind") == [
        "missing_roster_page",
        "missing_show_page",
        "total_differs",
    ]

    sync_trainings(inputs, warehouse)
    assert rows(signup_table(warehouse).read(), "state") == ["OH", "OH", "PA", "PA"]
    sync_trainings(
        given(
            training_pages=[make_admin_page("/trainings", make_training_list_html())]
        ),
        warehouse,
    )
    assert rows(signup_table(warehouse).read(), "state") == ["OH", "OH"]


def test_attendee_with_nested_section_is_fully_parsed(spark, given):
    roster_html = """<section><p>email: a&commat;x.example</p><section><p>role: Captain</p></section>
        <a phx-click="cancel_registration" phx-value-id="7">Remove</a></section>"""
    entries_df = queries.training_roster_entries(
        spark,
        given(training_pages=[make_admin_page("/trainings/5/attendees", roster_html)]),
    )
    assert rows(entries_df, "registration_id", "email", "role") == [
        (7, "a@x.example", "Captain")
    ]


def test_capture_summary_counts_missing_data(spark, given, crawl):
    signed_up_at = datetime(2026, 10, 10, 8)
    assert rows(
        queries.training_capture_summary(spark, given(training_pages=crawl))
    ) == [(make_date(20), "PA", 2, 2, 2, 1, 0, 1, signed_up_at, signed_up_at)]
