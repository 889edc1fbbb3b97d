"""Test approximate aggregations against exact results and evaluate both models on held-out data."""

from collections import defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from muster.jobs.reach import approx_people_reach, update_reach
from muster.operators.small import create_local_df
from muster.plans.bases.categories import predict_categories
from muster.plans.bases.queries import incident_category_suggestion
from muster.plans.events.queries import signup_cancellation_risk
from muster.plans.portal.queries import approx_claim_lead_time
from muster.sources.inputs import Inputs
from tests.builders import make_account, at, make_base, make_date, record, rows


def read_sample_rows(sample_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()


def test_approx_reach_is_close_to_exact_count_at_every_grouping_level(
    spark, sample_dir
):
    emails_by_group = defaultdict(set)
    for row in read_sample_rows(sample_dir, "user_snapshots"):
        if email := (row["email"] or "").strip().lower():
            state, day = row["state"], row["as_of_date"]
            for group in (
                ("state_day", state, day),
                ("state", state, None),
                ("day", None, day),
                ("all", None, None),
            ):
                emails_by_group[group].add(email)
    estimated = {
        tuple(group): count
        for *group, count in rows(approx_people_reach(spark, sample_dir))
    }
    assert estimated == pytest.approx(
        {group: len(emails) for group, emails in emails_by_group.items()},
        rel=0.03,
        abs=1,
    )


def test_reach_updates_incrementally_without_rereading_earlier_snapshots(
    given, warehouse
):
    update_reach(
        given(
            user_snapshots=[
                make_account(19, "a"),
                make_account(19, "b"),
                make_account(19, " ", "OH"),
            ]
        ),
        warehouse,
    )
    reach_df = update_reach(
        given(
            user_snapshots=[
                make_account(19, "ignored"),
                make_account(20, "B"),
                make_account(20, "c"),
            ]
        ),
        warehouse,
        make_date(20),
    )
    assert rows(reach_df.where("as_of_date IS NULL")) == [
        ("all", None, None, 3),
        ("state", "PA", None, 3),
    ]


def test_lead_time_percentiles_are_within_one_percent_rank_error(spark, sample_dir):
    claims = read_sample_rows(sample_dir, "shift_snapshots")
    latest_dates = {
        row["state"]: row["as_of_date"]
        for row in sorted(claims, key=lambda row: row["as_of_date"])
    }
    lead_times = defaultdict(list)
    for row in map(
        dict,
        {
            tuple(row.items())
            for row in claims
            if row["as_of_date"] == latest_dates[row["state"]]
        },
    ):
        try:
            lead_days = (
                row["date"]
                - datetime.strptime(
                    row["inserted_at"].strip(), "%Y-%m-%d %H:%M:%S"
                ).date()
            ).days
        except (AttributeError, TypeError, ValueError):
            continue
        lead_times[row["state"]].append(lead_days)
        lead_times["ALL"].append(lead_days)

    actual = rows(approx_claim_lead_time(spark, sample_dir))
    assert {state: count for state, count, *_ in actual} == {
        state: len(days) for state, days in lead_times.items()
    }
    for state, count, *percentiles in actual:
        for quantile, value in zip((0.1, 0.5, 0.9), percentiles):
            ranks = [
                rank
                for rank, lead_days in enumerate(sorted(lead_times[state]), start=1)
                if lead_days == value
            ]
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_cancellation_scores_rank_upcoming_signups_without_label_leakage(
    spark, sample_dir
):
    signups = {
        row["signup_id"]: row for row in read_sample_rows(sample_dir, "event_signups")
    }
    upcoming_ids = {
        key
        for key, row in signups.items()
        if row["utc_start_date"] and row["utc_start_date"] >= at(20, 0)
    }
    scores = dict(
        rows(
            signup_cancellation_risk(spark, sample_dir),
            "signup_id",
            "cancel_probability",
        )
    )
    assert scores.keys() == upcoming_ids and all(
        0 <= score <= 1 for score in scores.values()
    )

    positive_scores = [
        scores[key] for key in upcoming_ids if signups[key]["status"] == "CANCELLED"
    ]
    negative_scores = [
        scores[key]
        for key in upcoming_ids
        if signups[key]["status"] not in ("CANCELLED", None)
    ]
    concordant_pairs = sum(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    assert concordant_pairs / (len(positive_scores) * len(negative_scores)) >= 0.7

    inputs = Inputs(spark, sample_dir)
    masked_df = inputs.event_signups.withColumn(
        "status", when(col("utc_start_date") < at(20, 0), col("status"))
    )
    rescored_df = signup_cancellation_risk(
        spark, inputs.with_frames(event_signups=masked_df.repartition(3))
    )
    assert dict(rows(rescored_df, "signup_id", "cancel_probability")) == pytest.approx(
        scores, abs=1e-6
    )


@pytest.mark.parametrize(
    "past, share", [([], 0.0), (["CONFIRMED", None], 0.0), (["CANCELLED"], 1.0)]
)
def test_cancellation_risk_falls_back_to_base_rate_without_both_classes(
    spark, given, past, share
):
    history = [
        {"signup_id": n, "event_id": 1, "status": status, "utc_start_date": at(19)}
        for n, status in enumerate(past)
    ]
    upcoming = [
        {"signup_id": 8, "event_id": 1, "utc_start_date": at(20, 0)},
        {"signup_id": 9, "event_id": 1},
    ]
    assert rows(
        signup_cancellation_risk(spark, given(event_signups=[*history, *upcoming]))
    ) == [(8, 1, share)]


def test_category_suggestions_meet_accuracy_threshold_on_held_out_reports(
    spark, data_root
):
    suggestions_df = incident_category_suggestion(spark, str(data_root / "sf0.1"))
    hits = rows(
        suggestions_df.dropna().selectExpr(
            "given_category = suggested_category AS hit"
        ),
        "hit",
    )
    assert len(hits) >= 50 and sum(hits) / len(hits) >= 0.75


def test_category_suggestions_ignore_case_and_existing_label(spark, given):
    def get_suggestions(*reports: tuple) -> list:
        field_names = ["Voting Issue Category", "Notes / Comments"]
        records = [
            record(
                "pa",
                "Incident Reports",
                f"r{n}",
                dict(zip(field_names, values)),
                created_time=created_at,
            )
            for n, (created_at, *values) in enumerate(reports)
        ]
        inputs = given(
            base_sources=[make_base("pa", {"Incident Reports": field_names})],
            base_records=records,
        )
        return rows(
            incident_category_suggestion(spark, inputs),
            "record_id",
            "suggested_category",
        )

    before_cutoff = at(18, 0) - timedelta(seconds=1)
    to_score = [
        (at(18, 0), "Access", "SCANNER JAMMED"),
        (None, "Access", "Scanner jammed"),
        (before_cutoff, " ", "no ramp"),
    ]
    training = [
        (before_cutoff, "Equipment ", "the scanner jammed"),
        (before_cutoff, "Access", "there is no ramp"),
        (before_cutoff, "Other", " "),
    ]
    assert get_suggestions(*to_score, *training) == [
        ("r0", "Equipment"),
        ("r1", "Equipment"),
        ("r2", "Access"),
    ]
    assert get_suggestions(*to_score, training[0]) == [
        ("r0", "Equipment"),
        ("r1", "Equipment"),
        ("r2", "Equipment"),
    ]
    assert get_suggestions(*to_score) == [("r0", None), ("r1", None), ("r2", None)]


def test_rare_terms_are_not_dropped_from_large_vocabulary(spark):
    filler = " ".join(f"word{n}" for n in range(70_000))
    reports = [*[("Access", filler, at(1))] * 2, ("Equipment", "scanner jammed", at(1))]
    reports += [(None, "scanner jammed", at(19)), (None, "unheard of", at(19))]
    schema = "base_id string, record_id int, category string, description string, created_at timestamp"
    reports_df = create_local_df(
        spark, [("pa", n, *report) for n, report in enumerate(reports)], schema
    )
    assert rows(
        predict_categories(reports_df, make_date(18)),
        "record_id",
        "suggested_category",
        "confidence",
    ) == [
        (3, "Equipment", pytest.approx(1)),
        (4, "Access", pytest.approx(2 / 3)),
    ]


def test_risk_increases_smoothly_with_lead_time_and_referrer_features_do_not_collide(
    spark, given
):
    def make_signup(
        signup_id: int, start, lead_days: int, host: str, status: str | None = None
    ) -> dict:
        times = {
            "utc_start_date": start,
            "utc_created_date": start - timedelta(days=lead_days),
        }
        return {
            "signup_id": signup_id,
            "event_id": 1,
            "status": status,
            "referrer__url": f"https://{host}/",
            **times,
        }

    history = [
        make_signup(
            -n, at(1), n, "usual.example", "CANCELLED" if n > 120 else "CONFIRMED"
        )
        for n in range(1, 180)
    ]
    history += [
        make_signup(-200 - n, at(1), 30, "flaky.example", "CANCELLED")
        for n in range(30)
    ]
    upcoming = [
        make_signup(lead_days, at(25), lead_days, "usual.example")
        for lead_days in (180, 181, 900)
    ]
    upcoming += [make_signup(1, at(25), 30, "flaky.example")]
    upcoming += [
        make_signup(1_000 + n, at(25), 30, f"new{n}.example") for n in range(5_000)
    ]
    scored_df = signup_cancellation_risk(spark, given(event_signups=history + upcoming))
    risk = dict(rows(scored_df, "signup_id", "cancel_probability"))
    assert risk[180] < risk[181] < min(risk[180] + 0.01, risk[900])
    assert {risk[1_000 + n] for n in range(5_000)} == {risk[1_000]} and risk[1] > risk[
        1_000
    ] + 0.2
