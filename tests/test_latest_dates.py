"""Tests that views over landed tables find the latest dates without reading older partitions."""

from pathlib import Path

from muster.jobs.daily import STEPS, run_day
from muster.jobs.landed import with_landed_tables
from muster.operators.small import create_local_df
from muster.plans.roster.layer import VIEWS, InterfaceLayer
from tests.builders import (
    make_account,
    at,
    make_base,
    make_board,
    make_claim,
    list_data_files,
    make_date,
    make_project,
    record,
    rows,
    make_sheet_rows,
    task,
)

ALL_TIME_VIEWS = {"records_latest", "volunteer_roster", "volunteer_activity"}


def test_current_views_do_not_read_older_partitions(given, warehouse):
    def make_tracker_rows(day: int, primary_columns: list[str]) -> list[dict]:
        general_rows = make_sheet_rows(
            at(day),
            "general",
            [[], ["State", "Abbrev", "Quiz"], ["Ohio", "OH", f"day {day}"]],
        )
        return general_rows + make_sheet_rows(
            at(day), "primary", [[], ["State", "Abbrev", *primary_columns], ["Ohio"]]
        )

    tables = {"Polling Places": ["Name"], "Incident Reports": []}
    registries = dict(
        base_sources=[make_base("pa", tables), make_base("oh", tables, state="OH")],
        board_sources=[make_board()],
    )
    captures = dict(
        user_snapshots=[
            make_account(18, "old"),
            make_account(20, "ada"),
            make_account(18, "old", "OH"),
            make_account(19, "bo", "OH"),
        ],
        shift_snapshots=[make_claim(18, "old"), make_claim(20, "ada")],
        base_records=[
            *(
                record(base_key, "Polling Places", f"day {day}", {}, at(day))
                for base_key in ("pa", "oh")
                for day in (18, 19)
            ),
            record("pa", "Incident Reports", "only", {}, at(20)),
        ],
        board_captures=[
            task(at(18), "old"),
            task(at(19), "current"),
            make_project(at(19)),
            make_project(at(20)),
        ],
        tracker_rows=[
            *make_tracker_rows(18, ["Quiz"]),
            *make_tracker_rows(19, ["Quiz"]),
            *make_tracker_rows(20, []),
        ],
    )
    run_day(
        given(**registries, **captures),
        warehouse,
        jobs=[job for job in STEPS if "export" not in job],
    )
    # Corrupt the oldest partitions so that any attempt to read them fails.
    for file in list_data_files(Path(warehouse.root), f"*/as_of_date={make_date(18)}"):
        file.write_bytes(b"no longer Parquet")

    layer = InterfaceLayer(with_landed_tables(given(**registries), warehouse))
    views = {name: getattr(layer, name) for name in VIEWS}
    assert all(
        rows(view) is not None
        for name, view in views.items()
        if name not in ALL_TIME_VIEWS
    )
    assert rows(views["users_current"], "email") == ["ada", "bo"]
    assert rows(views["polling_places"], "base_key", "record_id") == [("oh", "day 19")]
    assert rows(views["board_current"], "task_gid") == ["current"]
    assert rows(views["tracker_cells_parsed"], "phase", "as_of_date") == [
        ("general", make_date(20)),
        ("primary", make_date(19)),
    ]
    assert ("pa__polling_places", make_date(19)) in rows(
        views["sync_health"], "scope", "latest_as_of"
    )


def test_partition_listing_matches_non_empty_snapshots(spark, warehouse):
    schema = "as_of_date date, state string, id int"
    table = warehouse.snapshots("accounts", schema, "state")
    states = ["PA", "", "N/A: {50%}, [é]*", "007"]
    assert table.snapshots() == set()
    table.seed(
        create_local_df(
            spark,
            [(make_date(day), state, day) for day in (19, 20) for state in states],
            schema,
        )
    )
    table.replace_snapshots(create_local_df(spark, [], schema), [(make_date(20), "PA")])

    assert table.snapshots() == set(rows(table.read(), "as_of_date", "state"))
    latest_df = table.read_snapshots(table.snapshots([make_date(20)]))
    assert rows(latest_df) == sorted((make_date(20), state, 20) for state in states[1:])
