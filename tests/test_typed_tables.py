"""Tests for atomic table replacement and for registering and refreshing typed tables."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import assert_true, col

from muster.crosscheck import build_crosscheck_sql
from muster.jobs.base_capture import BaseCapture
from muster.jobs.typed_tables import register_typed_tables
from muster.plans.bases import typed
from muster.sources.inputs import SCHEMAS, Inputs
from muster.sources.paths import Note
from muster.sources.storage import Warehouse
from tests.builders import at, make_base, list_data_files, record, rows

REGISTRY = [
    make_base("pa", {"Sites": [("Seats", "count")], "Empty": []}),
    make_base("oh", {"Sites": ["Name"]}, state="OH"),
]


def run_refresh(
    given, warehouse: Warehouse, *records: dict, registry=REGISTRY
) -> dict[str, str]:
    capture = BaseCapture(
        given(base_sources=registry, base_records=list(records)), warehouse
    )
    outcome = capture.run(with_views=False)
    actions = dict(rows(capture.table_summary(), "typed_table", "action"))
    assert outcome.failed == ("failed" in actions.values())
    return actions


def test_incomplete_write_keeps_current_version_and_stale_files_are_removed(
    spark, warehouse, monkeypatch
):
    def interrupt(*_) -> None:
        raise KeyboardInterrupt

    table = warehouse.versioned("numbers")
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(spark.range(100).selectExpr("100 / (id - 99) AS share"))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Note, "write", interrupt)
        table.replace(spark.range(7))
    assert rows(table.read(), "id") == [0, 1, 2]

    for _ in range(3):
        previous_df = table.read()
        table.replace(
            previous_df.selectExpr("id + 1 AS id").coalesce(1), {"step": "add one"}
        )
    assert (rows(previous_df, "id"), rows(table.read(), "id")) == ([2, 3, 4], [3, 4, 5])
    assert (
        table.standing().origin == {"step": "add one"}
        and len(list_data_files(Path(table.path), "*")) == 2
    )


def test_unwritten_table_reads_as_empty_only_if_schema_is_known(warehouse):
    assert rows(warehouse.versioned("numbers", "id long").read()) == []
    with pytest.raises(ValueError, match="nothing has been stored"):
        warehouse.versioned("numbers").read()


def test_table_is_rewritten_only_for_new_run_or_changed_field_metadata(
    given, warehouse
):
    initial_records = [
        record("pa", "Sites", "r1", {"Seats": "many"}, at(19)),
        record("oh", "Sites", "r2", {}, at(19)),
    ]
    assert set(run_refresh(given, warehouse, *initial_records).values()) == {"created"}
    initial_files = list_data_files(Path(warehouse.root), "bases")

    repeat_capture = BaseCapture(
        given(base_sources=REGISTRY, base_records=initial_records), warehouse
    )
    repeat_capture.run(with_views=False)
    assert list_data_files(Path(warehouse.root), "bases") == initial_files
    assert ("pa__sites", "seats", "string", 1, 1, 1) in rows(
        repeat_capture.column_summary()
    )

    updated_registry = [
        REGISTRY[0]
        | make_base("pa", {"Sites": [("Seats", "count")], "Empty": ["Notes"]}),
        REGISTRY[1],
    ]
    actions = run_refresh(
        given,
        warehouse,
        record("oh", "Sites", "r3", {}, at(20)),
        registry=updated_registry,
    )
    assert actions == {
        "pa__sites": "unchanged",
        "pa__empty": "replaced",
        "oh__sites": "replaced",
    }


def test_other_session_reads_only_committed_versions_from_catalog(
    spark, given, warehouse, monkeypatch
):
    consumer_session = spark.newSession()
    original_wide_table = typed.wide_table

    def get_seats_type_and_values() -> tuple:
        column_types = {
            column.name: column.dataType
            for column in consumer_session.catalog.listColumns("pa__sites")
        }
        return column_types["seats"], rows(
            consumer_session.sql("SELECT seats FROM pa__sites"), "seats"
        )

    def build_failing_wide_table(records_df, table):
        return original_wide_table(records_df, table).where(
            assert_true(col("_record_id") != "r2").isNull()
        )

    run_refresh(given, warehouse, record("pa", "Sites", "r1", {"Seats": 4}, at(19)))
    assert get_seats_type_and_values() == ("bigint", [4])

    new_records = [
        record("pa", "Sites", "r2", {"Seats": "many"}),
        record("oh", "Sites", "r3", {}),
    ]
    with monkeypatch.context() as patch:
        patch.setattr(typed, "wide_table", build_failing_wide_table)
        actions = run_refresh(given, warehouse, *new_records)
    assert actions == {
        "pa__sites": "failed",
        "pa__empty": "replaced",
        "oh__sites": "replaced",
    }
    assert get_seats_type_and_values() == ("bigint", [4])

    assert run_refresh(given, warehouse) == {
        "pa__sites": "replaced",
        "pa__empty": "unchanged",
        "oh__sites": "unchanged",
    }
    assert get_seats_type_and_values() == ("string", ["many"])

    assert register_typed_tables(Warehouse(spark, warehouse.root, "later")) == [
        "oh__sites",
        "pa__empty",
        "pa__sites",
    ]
    assert rows(consumer_session.table("later.oh__sites"), "_record_id") == ["r3"]
    assert (
        consumer_session.catalog.getTable("later.pa__empty").description
        == "The current records of Empty in base pa"
    )


def test_typed_table_layouts_agree_with_duckdb_on_full_tables(spark, sample_dir):
    capture = BaseCapture(Inputs(spark, sample_dir), Warehouse.scratch(spark))
    assert not capture.run(with_views=False).failed
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = (
            conn.sql(build_crosscheck_sql("typed_table_layouts"))
            .order("typed_table")
            .to_arrow_table()
        )
    actual_df = capture.table_summary(spark.newSession()).drop("action")
    assert rows(actual_df) == [
        tuple(row.values()) for row in expected.select(actual_df.columns).to_pylist()
    ]
