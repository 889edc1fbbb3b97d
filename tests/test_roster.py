"""Tests for the cross-system roster, volunteer activity, sync health and identity resolution."""

import pytest

from muster.jobs.publish import publish, get_view_sizes
from muster.plans.roster import people, queries
from muster.plans.roster.stitching import MAX_EMAILS_PER_PHONE
from tests.builders import (
    make_account,
    make_admin_page,
    at,
    make_base,
    make_board,
    make_claim,
    make_date,
    get_executed_plan,
    record,
    rows,
    settings,
    task,
)

VOLUNTEERS_TABLE = "Shifted Volunteers"


@pytest.fixture
def systems(given):
    """Ada is in all three systems and has left the portal; Bo is in a base and on a board; Cy only on a board."""
    return given(
        user_snapshots=[
            make_account(9, "ada@x.example", source_code="Old", id=9),
            make_account(
                19, " ADA@x.example", source_code="NEW", id=1, join_date="2025-12-01"
            ),
            make_account(20, None),
            make_account(20, "bo@x.example", "OH", phone_number="555"),
        ],
        base_sources=[
            make_base("pa", {VOLUNTEERS_TABLE: ["Email", "First Name"]}),
            make_base("quiz", {"Quiz Responses": ["Email"]}, "quiz"),
        ],
        base_records=[
            record("pa", VOLUNTEERS_TABLE, "r1", {"Email": "ada@x.example"}),
            record(
                "pa",
                VOLUNTEERS_TABLE,
                "r2",
                {"Email": "Bo@x.example", "First Name": "Newer"},
                created_time=at(5),
            ),
            record(
                "pa",
                VOLUNTEERS_TABLE,
                "r3",
                {"Email": "bo@x.example", "First Name": "Older"},
            ),
            record("quiz", "Quiz Responses", "q1", {"Email": "bo@x.example"}, at(18)),
        ],
        board_sources=[make_board()],
        board_captures=[
            task(at(18), "t1", notes="ada@x.example"),
            task(at(18), "t2", notes="bo@x.example"),
            task(
                at(19),
                "t3",
                name="Cy Ng",
                notes="cy@x.example",
                tags=[{"name": "Fair"}],
                created_at="2025-11-30",
            ),
            task(at(20), "t3", name="Cy Ng", stage="New"),
        ],
        shift_snapshots=[
            make_claim(20, "CY@x.example", date=make_date(25)),
            make_claim(20, "stranger@x.example"),
        ],
    )


def test_roster_takes_each_person_from_highest_priority_source(spark, systems):
    roster_df = queries.volunteer_roster(spark, systems).where("state = 'PA'")
    columns = [
        "email_raw",
        "first_name",
        "source_codes_ever",
        "is_active",
        "joined_this_cycle",
        "upcoming_shift_count",
    ]
    assert rows(roster_df, "source_system", *columns) == [
        # Cy stays active: the board's latest capture contains no emails, so it cannot mark anyone inactive.
        ("board", "cy@x.example", "Cy", ["fair"], True, False, 1),
        ("portal", " ADA@x.example", None, ["new", "old"], False, True, 0),
        ("self_add", "Bo@x.example", "Newer", [], True, True, 0),
    ]
    assert rows(queries.roster_self_adds(spark, systems), "email") == ["bo@x.example"]
    assert rows(queries.roster_board_people(spark, systems), "email") == [
        "cy@x.example"
    ]


def test_activity_has_one_event_per_action(spark, systems):
    assert rows(
        queries.volunteer_activity(spark, systems),
        "email",
        "event_type",
        "event_date",
        "detail",
    ) == [
        ("ada@x.example", "portal_registered", make_date(1).replace(2025, 12), "NEW"),
        ("bo@x.example", "quiz_submitted", make_date(1), "quiz"),
        ("bo@x.example", "self_added", make_date(5), "emergency self-add form"),
        (
            "cy@x.example",
            "board_added",
            make_date(30).replace(2025, 11),
            "added to state board (fair)",
        ),
        ("cy@x.example", "shift_claimed", make_date(25), None),
        ("stranger@x.example", "shift_claimed", None, None),
    ]


def test_verification_returns_failures_instead_of_raising(spark, systems):
    assert rows(queries.interface_verification(spark, systems).where("NOT passed")) == [
        ("board_has_email", "PA", 1, 1, False),
        ("claimant_on_roster", "PA", 2, 1, False),
        ("phone_shape", "OH", 1, 1, False),
    ]


def test_source_is_stale_after_more_than_one_day(spark, systems):
    health_df = queries.sync_health(spark, systems, run_date=make_date(21))
    assert rows(
        health_df.where("NOT is_fresh"), "source", "scope", "staleness_days"
    ) == [("base", "quiz__quiz_responses", 3)]


def test_bulk_upload_hours_count_distinct_people_per_state(spark, given):
    def make_accounts(state: str, count: int) -> list[dict]:
        return [
            make_account(
                20, f"p{n}@x.example", state, join_date=f"2026-01-05 10:{n % 60:02}:00"
            )
            for n in range(count)
        ]

    threshold = people.BULK_UPLOAD_HOURLY_THRESHOLD
    bulk_source_account = make_account(
        20, "old@x.example", "TX", source_code=" Previous_Years"
    )
    inputs = given(
        user_snapshots=[
            *make_accounts("PA", threshold),
            *make_accounts("OH", threshold - 1) * 2,
            bulk_source_account,
        ]
    )
    flagged_df = queries.roster_portal_people(spark, inputs).where("is_bulk_upload")
    assert rows(flagged_df, "state") == ["PA"] * threshold + ["TX"]
    assert rows(queries.bulk_upload_hours(spark, inputs), "state", "is_bulk_hour") == [
        ("OH", False),
        ("PA", True),
    ]


def test_roster_scans_and_shuffles_account_history_once(spark, sample_dir):
    plan = get_executed_plan(queries.volunteer_roster(spark, sample_dir))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert sum("regional_admin" in scan for scan in scans) == 1
    assert sum("payload" in scan for scan in scans) == 1


def test_shared_phones_link_emails_unless_phone_is_placeholder(spark, given):
    def make_accounts_with_phone(phone: str, count: int) -> list[dict]:
        return [
            make_account(20, f"{phone}-{n:02}@x.example", "TX", phone_number=phone)
            for n in range(count)
        ]

    inputs = given(
        user_snapshots=[
            make_account(9, "c@x.example", phone_number="100-555-0101"),
            make_account(20, "B@x.example", phone_number="+1 1005550101"),
            make_account(20, "a@x.example", "WI", phone_number="1005550102"),
            *make_accounts_with_phone("1005550199", MAX_EMAILS_PER_PHONE),
            *make_accounts_with_phone("0000000000", MAX_EMAILS_PER_PHONE + 1),
            *make_accounts_with_phone("555", 2),
        ],
        shift_snapshots=[make_claim(9, "b@x.example", "OH", phone_number="1005550102")],
    )
    groups_df = (
        queries.person_stitching(spark, inputs)
        .where("group_emails > 1")
        .drop("state", "email")
        .distinct()
    )
    assert rows(groups_df) == [
        ("1005550199-00@x.example", MAX_EMAILS_PER_PHONE, 1),
        ("a@x.example", 3, 3),
    ]


def test_published_views_and_functions_are_replaced_and_usable_from_sql(
    spark, given, systems
):
    publish(given(), names=["users_current"])
    assert rows(get_view_sizes(spark, ["users_current"])) == [("users_current", 14, 0)]
    publish(systems, names=["users_current"])
    result_df = spark.sql(
        "SELECT email FROM users_current WHERE state = norm_state('Ohio') AND email = norm_email(' BO@x.example')"
    )
    assert rows(result_df, "email") == ["bo@x.example"]
    with pytest.raises(ValueError, match="latest_users"):
        publish(systems, names=["latest_users"])


def test_funnel_counts_each_person_once_per_step(spark, given):
    quiz_fields = ["Email", "Correct Answers out of 2"]
    report_fields = ["Volunteer Email"]
    attendee_html = '<section><p>email: ADA@x.example</p><p>status: attending</p><a phx-click="cancel_registration">'
    inputs = given(
        user_snapshots=[
            make_account(20, "ada@x.example", source_code="Ally"),
            make_account(19, "bo@x.example", source_code="ally"),
            make_account(20, "cy@x.example", source_code="previous_years"),
        ],
        shift_snapshots=[
            make_claim(20, "ada@x.example"),
            make_claim(20, "ada@x.example", shift_id=2),
        ],
        base_sources=[
            make_base("quiz", {"Quiz Responses": quiz_fields}, "quiz"),
            make_base("pa", {"Incident Reports": report_fields}),
        ],
        base_records=[
            record(
                "quiz",
                "Quiz Responses",
                "q1",
                dict(zip(quiz_fields, ["ada@x.example", 2])),
            ),
            record(
                "quiz",
                "Quiz Responses",
                "q2",
                dict(zip(quiz_fields, ["bo@x.example", 1])),
            ),
            *(
                record(
                    "pa",
                    "Incident Reports",
                    f"r{n}",
                    {"Volunteer Email": f"{name}@x.example"},
                )
                for n, name in enumerate(["ada", "ada", "bo"])
            ),
        ],
        training_pages=[
            make_admin_page(
                "/trainings", '<tr><td><a href="/trainings/1">Basics</a></td></tr>'
            ),
            make_admin_page("/trainings/1", ""),
            make_admin_page("/trainings/1/attendees", attendee_html),
        ],
    )
    assert rows(queries.volunteer_funnel(spark, inputs)) == [
        ("PA", "portal", "ally", 2, 1, 0, 1, 1, 1, 2, 1),
        ("PA", "portal", "previous_years", 1, 1, 1, 0, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize(
    "view", ["users_current", "volunteer_roster", "volunteer_activity"]
)
def test_state_filter_is_pushed_down_to_user_snapshots_scan(spark, systems, view):
    publish(systems, names=[view])
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        plan = get_executed_plan(spark.sql(f"SELECT * FROM {view} WHERE state = 'PA'"))
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "user_snapshots" in line
    ]
    assert scans and all("EqualTo(state,PA)" in scan for scan in scans)


def test_activity_scans_base_records_once_without_salting(spark, sample_dir):
    plan = get_executed_plan(queries.volunteer_activity(spark, sample_dir))
    assert (
        sum("FileScan" in line and "record_id" in line for line in plan.splitlines())
        == 1
    )
    assert "_salt" not in plan
