"""Helpers for building input rows and collecting results. All people, addresses and numbers in tests are synthetic."""

import json
import random
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from muster.operators.small import create_local_df
from muster.sources.inputs import NON_NULL_COLUMNS, SCHEMAS

NBSP = "\N{NO-BREAK SPACE}"
ZERO_WIDTH = "\N{ZERO WIDTH SPACE}"

_id_counter = count(1)


def make_date(day: int) -> date:
    """Return the given day in the month of the default run date, 2026-10-20."""
    return date(2026, 10, day)


def at(day: int, hour: int = 10, minute: int = 0) -> datetime:
    return datetime(2026, 10, day, hour, minute, tzinfo=timezone.utc)


def make_account(day: int, email: str | None, state: str = "PA", **columns) -> dict:
    return {"as_of_date": make_date(day), "state": state, "email": email, **columns}


def make_claim(
    day: int, email: str | None, state: str = "PA", shift_id: int | None = 1, **columns
) -> dict:
    return {
        "as_of_date": make_date(day),
        "state": state,
        "email": email,
        "shift_id": shift_id,
        **columns,
    }


def make_pull_page(
    pulled_at: datetime,
    body: str | None,
    state: str = "PA",
    feed: str = "users",
    **columns,
) -> dict:
    return {
        "page_id": next(_id_counter),
        "feed": feed,
        "state": state,
        "pulled_at": pulled_at,
        "body": body,
        **columns,
    }


def make_admin_page(
    path: str, html: str | None, day: int = 20, state: str = "PA"
) -> dict:
    return {
        "page_id": next(_id_counter),
        "as_of_date": make_date(day),
        "state": state,
        "path": path,
        "html": html,
    }


def make_training_list_html(*trainings: tuple) -> str:
    """Build a training list page from (id, name, total) tuples."""

    def render_row(training_id, name: str, total: int) -> str:
        cells = [
            f"<a class='name' href='/trainings/{training_id}'>{name}</a>",
            "",
            "",
            "",
            "Open",
            total,
        ]
        return "<tr>" + "".join(f"<td>{cell}</td>" for cell in cells) + "</tr>"

    body = "".join(render_row(*training) for training in trainings)
    return f"<table><thead>{render_row(99, 'In the head', 0)}</thead><tbody>{body}</tbody></table>"


def make_roster_html(*registrations: tuple) -> str:
    """Build a roster page from each registration's ID and labelled lines."""

    def render_section(registration_id, *lines: str) -> str:
        cancel_link = f'<a phx-value-id="{registration_id}" phx-click="cancel_registration">Remove</a>'
        return "<section>" + "".join(f"<p>{line}</p>" for line in lines) + cancel_link

    return "<section><p>email: summary@x.example</p></section>" + "".join(
        render_section(*entry) for entry in registrations
    )


def make_base(
    key: str,
    tables: Mapping[str, list],
    base_type: str = "field_report",
    state: str = "PA",
    **columns,
) -> dict:
    """Build a registry row that uses ``key`` as its ID. Each field is a name or a (name, type) tuple."""
    schemas = [
        {
            "name": name,
            "fields": [
                dict(zip(("name", "type"), f if isinstance(f, tuple) else (f, "text")))
                for f in fields
            ],
        }
        for name, fields in tables.items()
    ]
    identity = {
        "base_id": key,
        "base_key": key,
        "name": key,
        "state": state,
        "base_type": base_type,
    }
    return {
        **identity,
        "enabled": True,
        "upsert_enabled": False,
        "table_schemas": schemas,
        **columns,
    }


def destination(key: str, state: str = "PA", /, **overrides: str | None) -> dict:
    return make_base(
        key,
        {},
        state=state,
        upsert_enabled=True,
        upsert_table="People",
        field_map_overrides=json.dumps(overrides),
    )


def record(
    base_id: str,
    table: str,
    record_id: str,
    fields: dict | str | None,
    synced_at=at(20),
    **columns,
) -> dict:
    return {
        "as_of_date": synced_at.date(),
        "synced_at": synced_at,
        "base_id": base_id,
        "table_name": table,
        "record_id": record_id,
        "created_time": at(1),
        "fields": json.dumps(fields) if isinstance(fields, dict) else fields,
        **columns,
    }


def make_board(gid: str = "b1", state: str = "PA", **columns) -> dict:
    return {
        "project_gid": gid,
        "name": f"Board {gid}",
        "state": state,
        "project_kind": "volunteer_pipeline",
        "stage_order": ["New", "Trained", "Placed"],
        "email_from_notes": True,
        "phone_from_notes": True,
        "enabled": True,
        **columns,
    }


def task(
    captured_at: datetime,
    gid: str,
    board_gid: str = "b1",
    stage: str | None = None,
    **payload,
) -> dict:
    memberships = (
        [
            {
                "project": {"gid": board_gid},
                "section": {"gid": f"s-{stage}", "name": stage},
            }
        ]
        if stage
        else []
    )
    return _make_board_object(
        captured_at, board_gid, "task", gid, {"memberships": memberships, **payload}
    )


def make_project(captured_at: datetime, board_gid: str = "b1", **payload) -> dict:
    return _make_board_object(captured_at, board_gid, "project", board_gid, payload)


def make_sheet_rows(
    synced_at: datetime, phase: str, grid: list[list], workbook_id: int = 1
) -> list[dict]:
    """Build the rows of a phase tab. ``grid`` starts at the group header row."""
    tab = f"Infrastructure ({phase.title()})"
    return [
        {
            "workbook_id": workbook_id,
            "synced_at": synced_at,
            "tab": tab,
            "row_no": row_no,
            "cells": cells,
        }
        for row_no, cells in enumerate(grid, start=2)
    ]


def make_export_target(key: str, *codes: str, enabled: bool = True) -> dict:
    target_type = "source_code" if codes else "state"
    return {
        "target_key": key,
        "target_type": target_type,
        "sheet_title": key,
        "source_codes": list(codes),
        "enabled": enabled,
    }


def write_table(path: Path, table: str, records: list[dict]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    assert all(row.keys() <= set(schema.names) for row in records)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    assert tables.keys() <= SCHEMAS.keys()
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def make_dirty_copy(source_dir: str, target_dir: Path) -> str:
    """Write a shuffled copy of the input tables, injecting nulls and duplicates wherever the library allows them."""
    rng, tables = random.Random(0), {}
    for table in SCHEMAS:
        records = pq.read_table(f"{source_dir}/{table}.parquet").to_pylist()
        for row in records if not table.endswith("_sources") else ():
            # Seed from the row's contents so that duplicate rows stay identical.
            row_rng = random.Random(repr(row))
            row.update(
                {
                    name: None
                    for name in row
                    if name not in NON_NULL_COLUMNS[table] and row_rng.random() < 0.04
                }
            )
        if table in (
            "user_snapshots",
            "shift_snapshots",
            "base_records",
            "board_captures",
            "code_archive",
        ):
            records += rng.sample(records, len(records) // 10)
        tables[table] = rng.sample(records, len(records))
    return write_tables(target_dir, **tables)


def rows(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples, or as scalars if a single column is requested. Nulls sort first."""
    collected = [
        tuple(row.values())
        for row in df.select(*(columns or df.columns)).toArrow().to_pylist()
    ]
    collected.sort(
        key=lambda row: [
            (value is not None, repr(value) if isinstance(value, list) else value)
            for value in row
        ]
    )
    return [row[0] for row in collected] if len(columns) == 1 else collected


def list_data_files(folder: Path, subdir_pattern: str) -> set[Path]:
    """List the Parquet files under the matching subdirectories. Every write generates new file names."""
    files = set(folder.glob(f"{subdir_pattern}/**/*.parquet"))
    assert files
    return files


def only(df: DataFrame) -> dict:
    (row,) = df.toArrow().to_pylist()
    return row


def evaluate_column_function(
    spark: SparkSession, function, values, data_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results."""
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return df.select(function(df.value)).toArrow().column(0).to_pylist()


def check(
    spark: SparkSession, function, cases: Mapping, data_type: str = "string"
) -> None:
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, cases, data_type)))
        == cases
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan, after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _make_board_object(
    captured_at: datetime, board_gid: str, resource_type: str, gid: str, payload: dict
) -> dict:
    return {
        "as_of_date": captured_at.date(),
        "captured_at": captured_at,
        "project_gid": board_gid,
        "resource_type": resource_type,
        "gid": gid,
        "payload": json.dumps({"gid": gid, **payload}),
    }
