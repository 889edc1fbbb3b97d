"""Tests for the base and board registry audit."""

from muster.plans.registries.queries import source_registry_audit
from muster.plans.upserts.targets import DEFAULT_FIELD_MAP
from tests.builders import at, make_base, make_board, record, rows, task


def test_audit_reports_each_issue_once(spark, given):
    tables = {
        "People": [name for name in DEFAULT_FIELD_MAP.values() if name != "County"],
        "Polling Places": ["Name"],
    }
    overrides = '{"polling_places": {"name": "name", "city": "town", "notes": null}}'
    inputs = given(
        base_sources=[
            make_base(
                "pa",
                tables,
                upsert_enabled=True,
                upsert_table="People",
                canonical_overrides=overrides,
            ),
            make_base("silent", {}),
            make_base("retired", {}, enabled=False),
        ],
        base_records=[
            record(base_key, table, "r1", {})
            for base_key in ("pa", "stray")
            for table in ("People", "Dropped")
        ]
        * 2,
        board_sources=[
            make_board(email_from_notes=False, stage_order=None),
            make_board("goals", project_kind="goal_timeline"),
        ],
        board_captures=[task(at(20), "t1"), task(at(20), "t2", "stray")],
    )
    assert rows(source_registry_audit(spark, inputs)) == [
        ("base", "pa", "mapped_field_missing", "County"),
        ("base", "pa", "override_column_missing", "polling_places.city"),
        ("base", "pa", "table_not_in_schema", "Dropped"),
        ("base", "silent", "never_captured", None),
        ("base", "stray", "not_registered", None),
        ("board", "b1", "no_email_source", None),
        ("board", "b1", "no_stage_order", None),
        ("board", "goals", "never_captured", None),
        ("board", "stray", "not_registered", None),
    ]
