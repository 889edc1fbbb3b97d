"""Run every query and job on full tables, compare the results with DuckDB and check the physical plans."""

import re
from collections import Counter
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime

import duckdb
import pyarrow as pa
import pytest

from muster.crosscheck import build_crosscheck_sql
from muster.jobs import (
    base_capture,
    board_capture,
    daily,
    destinations,
    event_export,
    feed_tables,
    person_store,
    portal_landing,
    publish,
    shift_sync,
    tracker_capture,
    training_sync,
    volunteer_export,
)
from muster.plans.catalog import QUERIES
from muster.sources.inputs import SCHEMAS
from muster.streaming import (
    latest_records,
    portal_roster,
    pull_landing,
    submission_counts,
)
from tests.builders import make_dirty_copy, write_tables

APPROXIMATE_QUERIES = {
    "approx_claim_lead_time",
    "incident_category_suggestion",
    "signup_cancellation_risk",
}

# Maps each DuckDB reference query to its Spark implementation. Slow ones are listed first so they start first.
QUERIES_WITH_DECLARED_RESULTS = {
    "daily_ledger": daily.daily_run_with_restart,
    "published_view_sizes": publish.publish_interface_layer,
    "landed_columns": base_capture.base_capture_job,
    "reporter_histories": person_store.person_lookup_job,
    "base_volunteer_standing": person_store.base_volunteer_standing_job,
    "shift_sync_log": shift_sync.shift_sync_job,
    "landed_users": portal_landing.user_sync_job,
    "landed_claims": portal_landing.shift_landing_job,
    "training_signups": training_sync.training_sync_job,
    "board_tasks": board_capture.board_capture_job,
    "tracker_cells": tracker_capture.tracker_capture_job,
    "volunteer_extracts": volunteer_export.volunteer_export_job,
    "default_export_targets": volunteer_export.default_export_targets,
    "event_rosters": event_export.event_roster_job,
    "feed_extract_sizes": feed_tables.legacy_fanout_job,
    "reloaded_claims": feed_tables.legacy_shift_reload_job,
    "merged_destinations": destinations.upsert_merge,
    "rekeyed_destinations": destinations.destination_rekey_migration,
    "recurring_flagged_keys": destinations.skipped_keys_monitor,
    "streamed_user_snapshots": pull_landing.stream_pull_landing,
    "latest_payloads": latest_records.stream_records_latest,
    "live_roster": portal_roster.stream_roster_upsert,
    "hourly_submissions": submission_counts.stream_submission_counts,
    **{
        name: query
        for name, query in QUERIES.items()
        if name not in APPROXIMATE_QUERIES
    },
}

UNSCALABLE_OPERATOR_PATTERN = (
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|InArrow"
)


@pytest.fixture(scope="module")
def folders(sample_dir, tmp_path_factory, spark) -> dict[str, str]:
    return {
        "sample": make_dirty_copy(sample_dir, tmp_path_factory.mktemp("sample")),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def runs(spark, folders, request):
    """Run the selected cases in a thread pool, each in its own Spark session to isolate the views it publishes."""

    def run_case(name: str, tables: str) -> tuple[pa.Table, str]:
        result_df = QUERIES_WITH_DECLARED_RESULTS[name](
            spark.newSession(), folders[tables]
        )
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        futures: dict[tuple[str, str], Future] = {
            (c["name"], c["tables"]): pool.submit(run_case, **c) for c in cases
        }
        yield futures
        pool.shutdown(cancel_futures=True)


def comparable(value):
    if isinstance(value, dict):
        return tuple(
            (key, comparable(nested_value)) for key, nested_value in value.items()
        )
    if isinstance(value, list):
        return tuple(map(comparable, value))
    return value if isinstance(value, datetime) else (type(value), value)


@pytest.mark.parametrize("name", QUERIES_WITH_DECLARED_RESULTS)
@pytest.mark.parametrize("tables", ["sample", "empty"])
def test_result_matches_duckdb_reference(runs, folders, name, tables):
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{folders[tables]}/{table}.parquet").create_view(
                table
            )
        expected = connection.sql(build_crosscheck_sql(name)).to_arrow_table()
    actual, plan = runs[name, tables].result()

    assert actual.column_names == expected.column_names
    assert Counter(map(comparable, actual.to_pylist())) == Counter(
        map(comparable, expected.to_pylist())
    )
    assert actual.num_rows or tables == "empty"
    assert not re.search(UNSCALABLE_OPERATOR_PATTERN, plan)
