"""Tests for task boards: contacts, stages, structure drift and capture."""

import json

from muster.jobs.board_capture import (
    board_field_catalog,
    capture_boards,
    structure_table,
    task_table,
)
from muster.jobs.report import findings_table
from muster.plans.boards import queries
from tests.builders import (
    make_account,
    at,
    make_board,
    make_claim,
    make_date,
    only,
    make_project,
    rows,
    task,
)


def test_custom_field_takes_precedence_over_notes(spark, given):
    notes = "call 1005550100@x.example or +1 (100) 555-0142 today"
    email_fields = [
        {"name": " EMAIL", "display_value": "Ada@x.example"},
        {"name": "Email", "display_value": "second@x.example"},
    ]
    inputs = given(
        board_sources=[
            make_board(email_field_name="email "),
            make_board("strict", email_from_notes=False, phone_from_notes=False),
        ],
        board_captures=[
            task(at(20), "t1", notes=notes, custom_fields=email_fields),
            task(
                at(20),
                "t2",
                notes="Bo@x.example.",
                custom_fields=[{"name": "Email", "display_value": " "}],
            ),
            task(at(20), "t3", "strict", notes=notes),
            # This JSON payload is intentionally truncated.
            {**task(at(20), "t4"), "payload": '{"notes": "cy@x.exa'},
        ],
    )
    assert [contact[2:] for contact in rows(queries.board_contacts(spark, inputs))] == [
        (
            "t1",
            "ada@x.example",
            "custom_field",
            "1005550142",
            "notes",
            "call  or  today",
        ),
        ("t2", "bo@x.example", "notes", None, None, "."),
        ("t4", None, None, None, None, None),
        ("t3", None, None, None, None, "call  or  today"),
    ]


def test_current_board_uses_latest_capture_with_tasks(spark, given):
    inputs = given(
        board_sources=[
            make_board(),
            make_board("b2"),
            make_board("goals", project_kind="goal_timeline"),
        ],
        board_captures=[
            task(at(19, 9), "superseded"),
            task(
                at(19),
                "shared",
                name=" Ada van Lee",
                stage="Placed",
                modified_at="2026-10-02T00:00:00Z",
            ),
            task(
                at(19), "shared", "b2", stage="New", modified_at="2026-10-01T00:00:00Z"
            ),
            make_project(at(19), name="Intake"),
            task(at(20, 9), "superseded"),
            make_project(at(20), name="Emptied"),
            task(at(20), "milestone", "goals"),
        ],
    )
    assert rows(
        queries.board_current(spark, inputs),
        "first_name",
        "last_name",
        "stage_order",
        "project_name",
    ) == [("Ada", "van Lee", 2, "Intake")]


def test_stage_transitions_are_classified_by_configured_order(spark, given):
    stage_by_day = {
        9: "New",
        10: "New",
        14: "Placed",
        15: "Trained",
        17: None,
        18: None,
        20: "Parked",
    }
    inputs = given(
        board_sources=[make_board()],
        board_captures=[
            task(at(day), "t1", stage=stage) for day, stage in stage_by_day.items()
        ],
    )
    assert [
        transition[2:]
        for transition in rows(queries.board_stage_transitions(spark, inputs))
    ] == [
        (make_date(14), make_date(10), "New", "Placed", 5, "forward"),
        (make_date(15), make_date(14), "Placed", "Trained", 1, "backward"),
        (make_date(17), make_date(15), "Trained", None, 2, "unranked"),
        (make_date(20), make_date(18), None, "Parked", 3, "unranked"),
    ]


def test_structure_drift_matches_on_section_id_and_ignores_order(spark, given):
    def make_sections(*pairs: tuple) -> list[dict]:
        return [{"gid": gid, "name": name} for gid, name in pairs]

    inputs = given(
        board_sources=[make_board()],
        board_captures=[
            make_project(
                at(9),
                sections=make_sections(
                    ("1", "New"), ("2", "Done"), ("3", None), (None, "Lost")
                ),
            ),
            make_project(
                at(20),
                name="Intake",
                archived=True,
                sections=make_sections(
                    ("2", "Done"), ("1", "Fresh"), ("1", "Repeat"), ("4", "Parked")
                ),
                custom_field_settings=[{"custom_field": {"name": "Size"}}] * 2,
            ),
        ],
    )
    assert rows(
        queries.board_structure_drift(spark, inputs),
        "change",
        "item",
        "old_value",
        "new_value",
    ) == [
        ("archived_changed", "b1", "false", "true"),
        ("board_renamed", "b1", None, "Intake"),
        ("field_added", "Size", None, "Size"),
        ("section_added", "4", None, "Parked"),
        ("section_removed", "3", None, None),
        ("section_renamed", "1", "New", "Fresh"),
    ]


def test_portal_overlap_counts_task_once_when_multiple_accounts_match(spark, given):
    inputs = given(
        board_sources=[make_board()],
        board_captures=[
            task(at(20), "t1", name="ADA  lee", notes="ada@x.example"),
            task(at(20), "t2", name="Bo", notes="bo@x.example"),
            task(at(20), "t3", notes="cy@x.example"),
            task(at(20), "t4"),
        ],
        user_snapshots=[
            *[make_account(20, "ada@x.example", first_name="Ada ", last_name="Lee")]
            * 2,
            make_account(20, None, first_name="Bo", last_name=" "),
            make_account(20, "bo@x.example", "OH"),
        ],
        shift_snapshots=[make_claim(20, "CY@x.example")],
    )
    assert rows(queries.board_portal_overlap(spark, inputs)) == [
        ("b1", "PA", 4, 3, 1, 2, 1, 1, 1)
    ]


def test_later_capture_without_tasks_clears_daily_board_snapshot(
    spark, given, warehouse
):
    registry = [make_board(), make_board("b2")]
    morning_captures = [
        task(at(19), "t1"),
        task(at(20), "t1", stage="Odd", notes="prefers mornings"),
        task(at(20), "t2", "b2"),
    ]
    assert not capture_boards(
        given(board_sources=registry, board_captures=morning_captures * 2), warehouse
    ).failed
    assert rows(task_table(warehouse).read(), "task_gid") == ["t1", "t1", "t2"]
    assert rows(findings_table(warehouse, "board_capture").read(), "kind") == [
        "leftover_notes",
        "unlisted_stage",
    ]

    evening_inputs = given(
        board_sources=registry, board_captures=[make_project(at(20, 18), archived=True)]
    )
    capture_boards(evening_inputs, warehouse)
    assert rows(task_table(warehouse).read(), "as_of_date", "task_gid") == [
        (make_date(19), "t1"),
        (make_date(20), "t2"),
    ]
    assert rows(structure_table(warehouse).read(), "archived") == [True]
    assert rows(findings_table(warehouse, "board_capture").read(), "kind") == [
        "board_archived"
    ]
    assert rows(
        queries.board_coverage(spark, evening_inputs), "tasks", "unranked_stages"
    ) == [(0, [])]


def test_email_is_suggested_only_for_unambiguous_name(spark, given):
    accounts = [
        ("a@x.example", "Ada", "PA"),
        ("A@x.example", "ada", "PA"),
        ("far@x.example", "Ada", "OH"),
    ]
    accounts += [("b1@x.example", "Bo", "PA"), ("b2@x.example", "Bo", "PA")]
    inputs = given(
        board_sources=[make_board()],
        board_captures=[
            task(at(20), "t1", name="Ada Lee"),
            task(at(20), "t2", name="Bo Lee"),
            task(at(20), "t3"),
            task(at(20), "reachable", name="Ada Lee", notes="own@x.example"),
        ],
        user_snapshots=[
            make_account(20, email, state, first_name=name, last_name="Lee")
            for email, name, state in accounts
        ],
    )
    suggestions_df = queries.board_email_suggestions(spark, inputs)
    assert rows(suggestions_df, "task_gid", "namesakes", "suggested_email") == [
        ("t1", 1, "a@x.example"),
        ("t2", 2, None),
        ("t3", 0, None),
    ]


def test_value_profile_distinguishes_null_from_empty_and_deduplicates_tasks(
    spark, given
):
    tagged_task = task(
        at(20),
        "t1",
        stage="Trained",
        notes="ada@x.example",
        tags=[{"name": "b"}, {"name": "a"}],
    )
    inputs = given(
        board_sources=[make_board()],
        board_captures=[tagged_task, tagged_task, task(at(20), "t2")],
    )
    assert rows(
        queries.board_value_profile(spark, inputs), "column_name", "value", "tasks"
    ) == [
        ("email_source", None, 1),
        ("email_source", "notes", 1),
        ("notes_had_email", "false", 1),
        ("notes_had_email", "true", 1),
        ("phone_source", None, 2),
        ("source_tags", "", 1),
        ("source_tags", "a, b", 1),
        ("stage", None, 1),
        ("stage", "Trained", 1),
        ("stage_order", None, 1),
        ("stage_order", "1", 1),
    ]


def test_board_metadata_is_flattened_and_stored_with_field_definitions(
    spark, given, warehouse
):
    settings = [
        {"custom_field": {"name": "Size", "type": "enum"}},
        {"custom_field": {"type": "text"}},
    ]
    sections = [{"gid": "2", "name": "New"}, {"gid": "1", "name": ""}]
    metadata = dict(
        name=" Intake",
        notes=" Ask Bo ",
        team={"name": "Field"},
        created_at="2026-10-01T10:00:00Z",
    )
    project = make_project(
        at(20),
        **metadata,
        modified_at="soon",
        sections=sections,
        custom_field_settings=settings
    )
    inputs = given(
        board_sources=[make_board(workspace_gid="w1")],
        board_captures=[make_project(at(20, 9)), project],
    )
    assert only(queries.board_structure_snapshots(spark, inputs)) == {
        "as_of_date": make_date(20),
        "project_gid": "b1",
        "project_name": " Intake",
        "state": "PA",
        "workspace_gid": "w1",
        "team_name": "Field",
        "owner_name": None,
        "archived": False,
        "project_created_at": at(1),
        "project_modified_at": None,
        "project_notes": "Ask Bo",
        "sections": sections,
        "section_names": ["New"],
        "custom_field_names": ["Size"],
        "n_custom_fields": 2,
    }
    capture_boards(inputs, warehouse)
    assert (
        json.loads(
            only(structure_table(warehouse).read())["custom_field_settings_json"]
        )
        == settings
    )


def test_field_catalog_tracks_type_changes_and_counts_only_first_value_per_task(
    spark, given
):
    def make_project_with_fields(captured_at, *fields) -> dict:
        return make_project(
            captured_at,
            custom_field_settings=[{"custom_field": field} for field in fields],
        )

    def make_task_with_values(gid: str, *values: tuple) -> dict:
        return task(
            at(20),
            gid,
            custom_fields=[
                {"name": name, "display_value": value} for name, value in values
            ],
        )

    text_field = {"name": "Size", "type": "text"}
    enum_field = {"name": "Size", "type": "enum", "options": [1.5]}
    captures = [
        make_project_with_fields(at(9), {"name": " "}),
        make_project_with_fields(at(12), text_field, enum_field),
        make_project_with_fields(at(20), enum_field, {"name": " "}, None),
    ]
    captures += [
        make_task_with_values("t1", (" SIZE", "L"), (" ", "x")),
        make_task_with_values("t2", ("Size", " "), ("size", "M")),
        make_task_with_values("t3"),
    ]
    catalog_df = board_field_catalog(
        spark, given(board_sources=[make_board()], board_captures=captures * 2)
    )
    assert rows(catalog_df.drop("project_gid")) == [
        (make_date(9), 1, " ", None, '{"name":" "}', None, False, 0, 0),
        (
            make_date(12),
            1,
            "Size",
            "text",
            '{"name":"Size","type":"text"}',
            None,
            False,
            0,
            0,
        ),
        (
            make_date(12),
            2,
            "Size",
            "enum",
            '{"name":"Size","type":"enum","options":[1.5]}',
            None,
            False,
            0,
            0,
        ),
        (
            make_date(20),
            1,
            "Size",
            "enum",
            '{"name":"Size","type":"enum","options":[1.5]}',
            "text",
            True,
            3,
            1,
        ),
        (make_date(20), 2, " ", None, '{"name":" "}', None, False, 3, 0),
        (make_date(20), 3, None, None, "{}", None, False, 3, 0),
    ]
