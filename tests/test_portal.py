"""Tests for portal pulls, current views and history."""

from muster.plans.portal import queries
from tests.builders import (
    make_account,
    at,
    make_claim,
    make_date,
    only,
    make_pull_page,
    rows,
)

CLAIMS = "shift_volunteers"
OFFERS = "state_shifts"


def test_users_current_uses_latest_available_snapshot_per_state(spark, given):
    inputs = given(
        user_snapshots=[
            make_account(19, "gone@x.example"),
            make_account(20, " Ada@X.example", id=1, phone_number="(100) 555-0100"),
            make_account(20, "ada@x.example", id=2),
            make_account(20, "  "),
            make_account(18, "bo@x.example", "OH"),
        ]
    )
    assert rows(
        queries.users_current(spark, inputs),
        "state",
        "email",
        "portal_id",
        "phone_number",
        "last_synced_at",
    ) == [
        ("OH", "bo@x.example", None, None, make_date(18)),
        ("PA", "ada@x.example", 2, ") 555-0100", make_date(20)),
    ]


def test_shift_counts_ignore_duplicate_claims_from_reruns(spark, given):
    upcoming_claim = make_claim(20, "ada@x.example", date=make_date(20))
    past_claim = make_claim(20, "ada@x.example", shift_id=2, date=make_date(19))
    inputs = given(
        shift_snapshots=[
            upcoming_claim,
            upcoming_claim,
            past_claim,
            make_claim(20, "Ada@x.example"),
            make_claim(20, " "),
            make_claim(20, None),
        ]
    )

    volunteers_df = queries.shift_volunteers_current(spark, inputs)
    assert rows(volunteers_df, "email", "shift_count", "upcoming_shift_count") == [
        (" ", 1, 0),
        ("Ada@x.example", 1, 0),
        ("ada@x.example", 2, 1),
    ]
    assert rows(queries.shift_signups(spark, inputs), "email") == [
        None,
        None,
        *["ada@x.example"] * 3,
    ]
    assert (
        rows(
            queries.shift_signups(spark, inputs, run_date=make_date(19)), "is_upcoming"
        ).count(True)
        == 2
    )


def test_pull_status_distinguishes_regressed_from_empty(spark, given):
    inputs = given(
        user_snapshots=[
            make_account(16, "a", "OH"),
            make_account(16, "b", "OH"),
            make_account(9, "c", "TX"),
            make_account(20, "d", "TX"),
        ],
        portal_pulls=[
            make_pull_page(at(20, 9), 'id\n1\n"two\nlines"'),
            make_pull_page(at(20, 10), "id\n1"),
            make_pull_page(at(20, 10), None, error="timeout"),
            make_pull_page(at(20), '{"errors": "not found"}', "OH"),
            make_pull_page(at(20), "id\n", "TX"),
            make_pull_page(at(20), "id\n1", "WI", error="http 502"),
        ],
    )
    assert rows(
        queries.pull_status(spark, inputs), "state", "rows_in", "prior_rows", "status"
    ) == [
        ("OH", 0, 2, "regressed"),
        ("PA", 2, 0, "ok"),
        ("TX", 0, 0, "empty"),
        ("WI", None, 0, "failed"),
    ]


def test_pull_quality_ignores_failed_page_body(spark, given):
    header = "id,date,start_time,end_time,locations_string,volunteers"
    inputs = given(
        portal_pulls=[
            make_pull_page(at(20), f"{header},Filled\n1\n \nx7", feed=OFFERS),
            make_pull_page(
                at(20), "<html>Bad gateway</html>\n1", feed=OFFERS, error="http 502"
            ),
            make_pull_page(at(20), "id\n1", feed="unknown"),
        ]
    )
    assert rows(queries.pull_quality_report(spark, inputs)) == [
        (OFFERS, "PA", at(20), 2, 1, 3, ["filled"], ["Filled"], 1, 1)
    ]


def test_national_count_deduplicates_volunteers_across_states(spark, given):
    inputs = given(
        portal_pulls=[
            make_pull_page(
                at(20),
                "email,date\nA@x.example,2025-11-04\n,2025-11-04\nb@x.example,2026-01-01",
                feed=CLAIMS,
            ),
            make_pull_page(at(19), "date,email\n2025-05-01, a@x.example", "OH", CLAIMS),
        ]
    )
    assert rows(queries.yearly_volunteer_count(spark, inputs)) == [
        ("ALL", 3, 1, 1),
        ("OH", 1, 0, 1),
        ("PA", 2, 1, 1),
    ]
    assert rows(queries.yearly_volunteer_count(spark, inputs, year=2020)) == [
        ("ALL", 0, 0, 0)
    ]


def test_open_places_is_null_without_claims_pull(spark, given):
    offers_csv = "id,volunteers,filled\n1,1,2\n2,4,0\nx,1,1"
    inputs = given(
        portal_pulls=[
            make_pull_page(at(20), offers_csv, feed=OFFERS),
            make_pull_page(
                at(20),
                "shift_id,email\n1,a@x.example\n01,A@x.example\n1,b@x.example\n2,",
                feed=CLAIMS,
            ),
            make_pull_page(at(20), offers_csv, "OH", OFFERS),
        ]
    )
    assert rows(
        queries.shift_capacity_fill(spark, inputs),
        "state",
        "shift_id",
        "claimed",
        "open_places",
        "counts_agree",
    ) == [
        ("OH", 1, None, None, None),
        ("OH", 2, None, None, None),
        ("PA", 1, 2, 0, True),
        ("PA", 2, 0, 4, True),
    ]


def test_validity_period_ends_on_missing_user_but_not_missing_snapshot(spark, given):
    email = "ada@x.example"
    inputs = given(
        user_snapshots=[
            make_account(9, email, role="Greeter"),
            make_account(12, email.upper(), role="Greeter "),
            make_account(13, None),
            make_account(14, email, role="Greeter"),
            make_account(15, email, role="Greeter", id=1),
            make_account(15, email, role="Captain", id=2),
        ]
    )
    assert rows(
        queries.user_attribute_history(spark, inputs),
        "version",
        "role",
        "valid_from",
        "valid_to",
    ) == [
        (1, "Greeter", make_date(9), make_date(13)),
        (2, "Greeter", make_date(14), make_date(15)),
        (3, "Captain", make_date(15), None),
    ]
    daily_flow = rows(
        queries.roster_daily_flow(spark, inputs),
        "as_of_date",
        "people",
        "new_people",
        "returned",
        "departed",
    )
    assert [counts for _, *counts in daily_flow] == [
        [1, 1, 0, 0],
        [1, 0, 0, 0],
        [0, 0, 0, 1],
        [1, 0, 1, 0],
        [1, 0, 0, 0],
    ]


def test_claim_removed_before_shift_is_marked_cancelled(spark, given):
    email = "ada@x.example"
    inputs = given(
        shift_snapshots=[
            make_claim(9, email, shift_id=1, date=make_date(12)),
            make_claim(9, email, shift_id=2, date=make_date(11)),
            make_claim(9, email, shift_id=3),
            make_claim(12, None),
            make_claim(20, email, shift_id=3),
        ]
    )
    assert rows(
        queries.shift_claim_lifetimes(spark, inputs),
        "shift_id",
        "gone_on",
        "outcome",
        "had_gap",
    ) == [
        (1, make_date(12), "cancelled", False),
        (2, make_date(12), "expired", False),
        (3, None, "held", True),
    ]


def test_row_diff_counts_duplicates_and_distinguishes_null_from_empty_string(
    spark, given
):
    before = [
        make_account(9, "old"),
        make_account(19, "same"),
        make_account(19, "twice"),
        make_account(19, "edited", role=None),
    ]
    after = [
        make_account(20, "same"),
        make_account(20, "twice"),
        make_account(20, "twice"),
        make_account(20, "edited", role=""),
    ]
    inputs = given(user_snapshots=[*before, *after, make_account(20, "alone", "OH")])
    assert rows(queries.snapshot_row_diff(spark, inputs), "email", "change") == [
        ("edited", "added"),
        ("edited", "removed"),
        ("twice", "copies"),
    ]


def test_regression_is_reported_on_first_day_only(spark, given):
    inputs = given(
        shift_snapshots=[
            make_claim(9, "a", "OH"),
            make_claim(9, "a", "OH"),
            make_claim(15, "b"),
            make_claim(20, "b"),
        ]
    )
    ohio_df = queries.snapshot_regressions(spark, inputs).where("state = 'OH'")
    assert rows(ohio_df, "as_of_date", "row_count", "distinct_rows", "status") == [
        (make_date(9), 2, 1, "ok"),
        (make_date(15), 0, 0, "regressed"),
        (make_date(20), 0, 0, "empty"),
    ]


def test_normalized_join_keys_match_claimants_that_raw_keys_miss(spark, given):
    duplicate_account = make_account(20, "Ada@x.example", phone_number="100-555-0100")
    inputs = given(
        user_snapshots=[
            duplicate_account,
            duplicate_account,
            make_account(20, "ADA@x.example"),
            make_account(20, " ada@x.example"),
            make_account(20, " "),
        ],
        shift_snapshots=[
            make_claim(20, "ada@x.example"),
            make_claim(20, "bo@x.example"),
            make_claim(20, "cy@x.example", "OH"),
        ],
    )
    assert only(queries.identity_key_report(spark, inputs)) == {
        "state": "PA",
        "raw_emails": 3,
        "lower_emails": 2,
        "normal_emails": 1,
        "phones_changed": 1,
        "claimants": 2,
        "unmatched_normal": 1,
        "unmatched_raw": 2,
    }


def test_classifies_unregistered_claimants_by_reason(spark, given):
    inputs = given(
        user_snapshots=[
            make_account(19, "left@x.example"),
            make_account(20, "here@x.example"),
            make_account(9, "far@x.example", "OH"),
        ],
        shift_snapshots=[
            make_claim(20, f"{name}@X.example")
            for name in ("left", "here", "far", "new")
        ],
    )
    assert rows(queries.unregistered_claimants(spark, inputs), "email", "reason") == [
        ("far@x.example", "other_state"),
        ("left@x.example", "left_portal"),
        ("new@x.example", "never_registered"),
    ]
