"""Tests for record bases: the column plan, canonical views under schema drift, history and capture."""

import json

import pytest
from pyspark.sql.functions import assert_true, contains, lit, when

from muster.jobs.base_capture import BaseCapture, history_table
from muster.jobs.report import findings_table
from muster.plans.bases import canonical, catalog, queries
from muster.sources.versioned import VersionedTable
from tests.builders import make_account, at, make_base, make_date, only, record, rows

QUIZ = "Quiz Responses"
INCIDENTS = "Incident Reports"
PEOPLE = "Shifted Volunteers"
PLACES = "Polling Places"


def test_colliding_column_names_get_first_unused_suffix(spark, given):
    tables = {
        "places": ["Dropped"],
        "Places!": [
            "County",
            "county_2",
            ("County?", "checkbox"),
            "county 2",
            ("★", "rating"),
            None,
        ],
        "PLACES": ["Excluded"],
    }
    inputs = given(
        base_sources=[
            make_base("pa", tables, exclude_tables=["PLACES"]),
            make_base("off", tables, enabled=False),
        ]
    )
    assert rows(
        queries.base_column_plan(spark, inputs),
        "position",
        "typed_table",
        "column_name",
        "planned_type",
    ) == [
        (1, "pa__places", "county", "string"),
        (2, "pa__places", "county_2", "string"),
        (3, "pa__places", "county_3", "boolean"),
        (4, "pa__places", "county_2_2", "string"),
        (5, "pa__places", "_unnamed", "bigint"),
        (6, "pa__places", "_unnamed_2", "string"),
    ]


def test_quiz_scores_are_resolved_per_base_schema(spark, given):
    inputs = given(
        base_sources=[
            make_base(
                "plain",
                {QUIZ: ["Correct answers (out of 9)", "Correct answers (out of 12)"]},
                "quiz",
            ),
            make_base(
                "forced",
                {QUIZ: ["Total"]},
                "quiz",
                canonical_overrides='{"quiz_responses": {"score": "total", "passed": "total"}}',
            ),
            make_base("renamed", {QUIZ: ["Grade"]}, "quiz"),
            make_base("empty", {QUIZ: ["Email"]}, "quiz"),
        ],
        base_records=[
            record(
                "plain",
                QUIZ,
                "r1",
                {"Correct answers (out of 9)": 9, "Correct answers (out of 12)": 11.5},
            ),
            record(
                "plain",
                QUIZ,
                "r2",
                {"Correct answers (out of 12)": {"error": "#ERROR!"}},
            ),
            record("plain", QUIZ, "deleted", {}, at(19)),
            record("forced", QUIZ, "r3", {"Total": "3"}),
            record("renamed", QUIZ, "r4", {"Grade": 5}),
        ],
    )
    assert rows(
        queries.quiz_responses(spark, inputs),
        "record_id",
        "score",
        "score_max",
        "passed",
    ) == [
        ("r1", 12, 12, True),
        ("r2", None, 12, None),
        ("r3", 3, None, None),
        ("r4", None, None, None),
    ]
    assert rows(
        queries.canonical_fill_rates(spark, inputs).where("column_name = 'score'"),
        "base_key",
        "fill_rate",
    ) == [
        ("empty", None),
        ("forced", 1.0),
        ("plain", 0.5),
        ("renamed", 0.0),
    ]


def test_overrides_remap_or_null_columns_and_warn_on_missing_source(
    spark, given, caplog
):
    overrides = json.dumps(
        {
            "incident_reports": {
                "description": "story",
                "caller": None,
                "source": "channel",
            }
        }
    )
    fields = {
        "Story": "Long line",
        "Caller": "Ada",
        "Source": "Phone",
        "Requires escalation": "Yes",
        "Escalation resolved": True,
    }
    inputs = given(
        base_sources=[
            make_base("pa", {INCIDENTS: list(fields)}, canonical_overrides=overrides)
        ],
        base_records=[record("pa", INCIDENTS, "r1", fields)] * 2,
    )
    reports_df = queries.incident_reports(spark, inputs)
    assert rows(
        reports_df,
        "description",
        "caller",
        "source",
        "requires_escalation",
        "escalation_resolved",
    ) == [("Long line", None, None, None, True)]
    assert "missing column 'channel'" in caplog.text


@pytest.fixture
def linked_base(given):
    tables = {
        PEOPLE: ["Email", "Full Name"],
        PLACES: ["Polling Place", "County"],
        "Checklist Submissions": ["Volunteer", "Polling Places"],
        "Poll Monitoring Checklist": ["Volunteer", "Volunteer Email"],
        INCIDENTS: ["Polling Place", "Requires Escalation"],
    }
    return given(
        base_sources=[make_base("pa", tables), make_base("other", tables, state="OH")],
        base_records=[
            record(
                "pa", PEOPLE, "ada", {"Email": "Ada@x.example", "Full Name": "Ada Lee"}
            ),
            record("pa", PEOPLE, "bo", {"Email": "bo@x.example"}),
            record("other", PEOPLE, "cy", {"Email": "ada@x.example"}),
            record("pa", PLACES, "hall", {"Polling Place": "Town Hall"}),
            record("pa", PLACES, "school", {"Polling Place": "School"}),
            record(
                "pa",
                "Checklist Submissions",
                "c1",
                {"Volunteer": ["ada", "bo"], "Polling Places": ["hall", "school"]},
            ),
            record(
                "pa",
                "Checklist Submissions",
                "c2",
                {"Volunteer": ["cy"], "Polling Places": '["hall"]'},
            ),
            record("pa", "Poll Monitoring Checklist", "c3", {"Volunteer": ["ada"]}),
            record(
                "pa",
                INCIDENTS,
                "i1",
                {"Polling Place": ["hall"], "Requires Escalation": True},
            ),
        ],
        user_snapshots=[
            make_account(19, "bo@x.example"),
            make_account(20, "ADA@x.example"),
            make_account(20, "ada@x.example"),
        ],
    )


def test_linked_record_fills_only_columns_missing_from_table(spark, linked_base):
    checklists_df = queries.checklist_submissions(spark, linked_base)
    assert rows(
        checklists_df, "record_id", "volunteer_email", "volunteer_name", "polling_place"
    ) == [
        ("c1", "ada@x.example", "Ada Lee", "Town Hall"),
        ("c2", None, None, None),
        ("c3", None, "Ada Lee", None),
    ]


def test_unreferenced_records_are_not_parsed(spark, given, monkeypatch):
    def parse_or_fail_if_unlinked(field_names: str):
        assertion = assert_true(~contains("fields", lit("unlinked")))
        return when(assertion.isNull(), catalog.field_values(field_names))

    inputs = given(
        base_sources=[
            make_base("pa", {"Checklist Submissions": ["Volunteer"], PEOPLE: ["Email"]})
        ],
        base_records=[
            record("pa", "Checklist Submissions", "c1", {"Volunteer": ["v0"]}),
            *(
                record(
                    "pa",
                    PEOPLE,
                    f"v{n}",
                    {"Email": "unlinked" if n else "ada@x.example"},
                )
                for n in range(300)
            ),
        ],
    )
    monkeypatch.setattr(canonical, "field_values", parse_or_fail_if_unlinked)
    assert rows(queries.checklist_submissions(spark, inputs), "volunteer_email") == [
        "ada@x.example"
    ]


def test_polling_place_coverage_counts_only_first_id_of_json_array(spark, linked_base):
    coverage_df = queries.polling_place_coverage(spark, linked_base)
    assert rows(coverage_df, "name", "checklists", "incidents", "open_escalations") == [
        ("School", 0, 0, 0),
        ("Town Hall", 1, 1, 1),
    ]


def test_in_portal_requires_current_account_in_same_state(spark, linked_base):
    volunteers_df = queries.shifted_volunteers(spark, linked_base)
    assert rows(volunteers_df, "record_id", "in_portal") == [
        ("ada", True),
        ("bo", False),
        ("cy", False),
    ]


def test_history_keeps_deleted_records_and_tracks_field_changes(spark, given):
    initial_record = record(
        "pa", "T", "r1", '{"A.b": 1.50, "Gone": "x", "Same": 7, "List": [1]}', at(19)
    )
    inputs = given(
        base_sources=[make_base("pa", {"T": ["A.b"]}, enabled=False)],
        base_records=[
            initial_record,
            initial_record,
            record("pa", "T", "deleted", None, at(19)),
            record(
                "pa",
                "T",
                "r1",
                '{"Same": "7", "List": [1], "A.b": 1.5, "Gone": null, "New": true}',
            ),
        ],
    )
    assert rows(
        queries.records_latest(spark, inputs), "record_id", "is_in_latest_run"
    ) == [
        ("deleted", False),
        ("r1", True),
    ]
    assert rows(queries.record_history_deduped(spark, inputs), "copies") == [1, 1, 2]
    assert rows(
        queries.record_field_changes(spark, inputs),
        "field_name",
        "old_value",
        "new_value",
        "change",
    ) == [
        ("A.b", "1.50", "1.5", "edited"),
        ("Gone", "x", None, "cleared"),
        ("New", None, "true", "set"),
    ]
    lookup_df = queries.record_field_lookup(
        spark, inputs, ["A.b", "Gone", "List", "same"]
    )
    assert rows(lookup_df, "field_name", "value") == [
        ("A.b", "1.5"),
        ("Gone", None),
        ("List", None),
    ]
    drift_df = queries.record_field_drift(spark, inputs).where(
        "field_name IN ('A.b', 'Same', 'Gone')"
    )
    assert rows(
        drift_df, "field_name", "last_seen", "records", "json_kinds", "in_schema"
    ) == [
        ("A.b", make_date(20), 1, ["number"], True),
        ("Gone", make_date(19), 1, ["string"], False),
        ("Same", make_date(20), 1, ["number", "string"], False),
    ]


@pytest.fixture
def typed_bases(given):
    fields = [
        ("Cost", "currency"),
        ("Booths", "count"),
        ("Score", "number"),
        ("Seen", "dateTime"),
        ("Open", "checkbox"),
    ]
    return given(
        base_sources=[
            make_base("pa", {"Sites": fields, "Empty": fields}),
            make_base("oh", {"Sites": fields}),
            make_base("Bad__key", {"T": ["A"]}),
        ],
        base_records=[
            record("pa", "Sites", "r1", {"Cost": 9}, at(20, 9)),
            record(
                "pa",
                "Sites",
                "r1",
                {
                    "Cost": 1.5,
                    "Booths": 3.0,
                    "Score": 4,
                    "Seen": "2026-10-20",
                    "Extra": 1,
                },
            ),
            record(
                "pa",
                "Sites",
                "r2",
                {"Score": {"error": "#ERROR!"}, "Seen": "soon", "Open": True},
            ),
            record("oh", "Sites", "r3", {}, at(19)),
        ],
    )


def test_single_type_mismatch_widens_column_to_string(spark, typed_bases, warehouse):
    capture = BaseCapture(typed_bases, warehouse)
    assert capture.run().failures == 1
    stored_tables = capture.stored_tables()

    assert rows(stored_tables["pa__sites"]) == [
        ("r1", at(1), 1.5, 3, "4", at(20, 0), None, at(20)),
        ("r2", at(1), None, None, '{"error":"#ERROR!"}', None, True, at(20)),
    ]
    assert (
        stored_tables["pa__empty"].isEmpty()
        and dict(stored_tables["pa__empty"].dtypes)["score"] == "double"
    )
    assert rows(capture.column_summary().where("misfits > 0")) == [
        ("pa__sites", "score", "string", 2, 2, 1),
        ("pa__sites", "seen", "timestamp", 2, 1, 1),
    ]
    assert rows(findings_table(warehouse, "base_capture").read(), "kind") == [
        "bad_base_key",
        "failed_cast",
        "failed_cast",
    ]
    assert (
        only(
            queries.base_typed_values(spark, typed_bases).where(
                "column_name = 'booths'"
            )
        )["bigint_value"]
        == 3
    )
    assert spark.table("polling_places").isEmpty()


def test_table_write_failure_does_not_affect_other_tables(
    typed_bases, warehouse, monkeypatch
):
    original_replace = VersionedTable.replace

    def fail_on_pa_sites(table: VersionedTable, *args):
        if table.path.endswith("pa__sites"):
            raise OSError("disk full")
        return original_replace(table, *args)

    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "replace", fail_on_pa_sites)
        capture = BaseCapture(typed_bases, warehouse, ["pa", "oh"])
        assert capture.run().failures == 1
    assert sorted(capture.stored_tables()) == ["oh__sites", "pa__empty"]

    assert not BaseCapture(typed_bases, warehouse, ["pa"], "sites").run().failed
    assert capture.stored_tables()["pa__sites"].count() == 2
    assert rows(history_table(warehouse).read(), "record_id", "synced_at") == [
        ("r1", at(20)),
        ("r2", at(20)),
        ("r3", at(19)),
    ]


def test_undelivered_base_is_preserved_but_emptied_table_is_truncated(given, warehouse):
    registry = [
        make_base("pa", {"Sites": ["Name"], "Notes": ["Text"]}),
        make_base("oh", {"Sites": ["Name"]}),
    ]
    previous_records = [
        record("pa", "Sites", "r1", {}, at(19)),
        record("oh", "Sites", "r2", {}, at(19)),
    ]
    for records in (previous_records, [record("pa", "Notes", "r3", {})]):
        capture = BaseCapture(
            given(base_sources=registry, base_records=records), warehouse
        )
        assert not capture.run().failed
    ids_by_table = {
        name: rows(df, "_record_id") for name, df in capture.stored_tables().items()
    }
    assert ids_by_table == {"oh__sites": ["r2"], "pa__notes": ["r3"], "pa__sites": []}


def test_capture_raises_for_unknown_base(typed_bases, warehouse):
    with pytest.raises(ValueError, match="nowhere"):
        BaseCapture(typed_bases, warehouse, ["nowhere"])
