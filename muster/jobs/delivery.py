"""Ingest a delivery of captures from any of the sources and report the result for each capture."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, to_json

from muster.functions.times import utc_date
from muster.jobs import base_capture, board_capture, portal_landing, tracker_capture
from muster.jobs.publish import run_jobs_concurrently
from muster.jobs.report import FAILURE, Outcome, Report, findings_table
from muster.operators.joins import union_by_name
from muster.operators.small import collect_small
from muster.parallel import map_concurrently, run_concurrently
from muster.plans.portal import pulls
from muster.plans.trackers import grid
from muster.session import checkpoint
from muster.sources.inputs import Inputs
from muster.sources.stamps import IngestionLog
from muster.sources.storage import Table, Warehouse

SCOPE_DAY_KEY = ["source", "scope_id", "as_of_date"]


@dataclass(frozen=True)
class CaptureSource:
    """A source's input ``table``, query for valid ``captures``, ingestion job, target table and ingestion log."""

    table: str
    captures: Callable[[Inputs], DataFrame]
    land: Callable[[Inputs, Warehouse], Outcome]
    stored: Callable[[Warehouse], Table]
    stamps: Callable[[Warehouse], IngestionLog]


def _build_portal_source(
    feed: pulls.Feed, landing_job: Callable[[Inputs, Warehouse], Outcome]
) -> CaptureSource:
    def get_feed_captures(inputs: Inputs) -> DataFrame:
        successful_pulls = pulls.get_successful_pulls(
            pulls.filter_pages_by_feed(inputs.portal_pulls, feed)
        )
        return successful_pulls.select(
            "state", "state", utc_date("pulled_at"), "pulled_at"
        )

    return CaptureSource(
        "portal_pulls",
        get_feed_captures,
        landing_job,
        lambda warehouse: portal_landing.snapshot_table(warehouse, feed),
        lambda warehouse: portal_landing.pull_stamps(warehouse, feed),
    )


def _get_base_runs(inputs: Inputs) -> DataFrame:
    runs = inputs.base_records.select("base_id", "as_of_date", "synced_at").distinct()
    enabled_runs = runs.join(inputs.base_sources.where("enabled"), "base_id")
    return enabled_runs.select("base_id", "base_key", "as_of_date", "synced_at")


def _get_board_captures(inputs: Inputs) -> DataFrame:
    captures = inputs.board_captures.select(
        "project_gid", "as_of_date", "captured_at"
    ).distinct()
    enabled_captures = captures.join(
        inputs.board_sources.where("enabled"), "project_gid"
    )
    return enabled_captures.select(
        "project_gid", "project_gid", "as_of_date", "captured_at"
    )


def _get_tracker_reads(inputs: Inputs) -> DataFrame:
    valid_reads = (
        grid.parse_tab_layouts(inputs.tracker_rows)
        .where("status = 'ok'")
        .select(*grid.READ_KEYS, "as_of_date")
        .distinct()
    )
    return valid_reads.selectExpr(
        "string(workbook_id)", "string(workbook_id)", "as_of_date", "synced_at"
    )


CAPTURE_SOURCES = {
    pulls.USERS_FEED.name: _build_portal_source(
        pulls.USERS_FEED, portal_landing.sync_users
    ),
    pulls.CLAIMS_FEED.name: _build_portal_source(
        pulls.CLAIMS_FEED, portal_landing.land_shifts
    ),
    "base": CaptureSource(
        "base_records",
        _get_base_runs,
        lambda inputs, warehouse: base_capture.BaseCapture(inputs, warehouse).run(
            history_only=True
        ),
        base_capture.history_table,
        base_capture.history_stamps,
    ),
    "board": CaptureSource(
        "board_captures",
        _get_board_captures,
        board_capture.capture_boards,
        board_capture.task_table,
        board_capture.capture_stamps,
    ),
    "tracker": CaptureSource(
        "tracker_rows",
        _get_tracker_reads,
        tracker_capture.capture_trackers,
        tracker_capture.cell_table,
        tracker_capture.read_stamps,
    ),
}


def failure_log_table(warehouse: Warehouse) -> Table:
    """Return the log of failed pulls, rejected reads and failed writes for all deliveries, with reasons in ``detail``."""
    return warehouse.table(
        "delivery_log", "run_at timestamp, kind string, scope string, detail string"
    )


def get_delivered_captures(inputs: Inputs) -> DataFrame:
    """Return the valid captures as ``source``, ``scope_id``, ``scope`` (its name), ``as_of_date`` and ``taken_at``."""
    columns = ["scope_id", "scope", "as_of_date", "taken_at"]
    captures = {
        name: source.captures(inputs).toDF(*columns)
        for name, source in _get_delivered_sources(inputs).items()
    }
    return union_by_name(
        *(df.withColumn("source", lit(name)) for name, df in captures.items())
    )


def land_delivery(inputs: Inputs, warehouse: Warehouse) -> tuple[Outcome, DataFrame]:
    """Ingest each delivered source's snapshots and return the outcome with a summary per captured scope and day.

    ``action`` is ``landed``, ``replaced``, ``unchanged`` or ``stale``, depending on how the latest capture compares
    with the stored one, or ``extended`` if it is the same capture with new data. ``stored_at`` and ``row_count``
    describe the current capture after ingestion. The sources share no tables, so they are ingested concurrently.
    """
    sources = _get_delivered_sources(inputs)
    captures = get_delivered_captures(
        tracker_capture.with_archived_rows(inputs, warehouse)
    )
    latest_captures = captures.groupBy(*SCOPE_DAY_KEY, "scope").agg(
        F.max("taken_at").alias("taken_at")
    )
    action_expr = """CASE WHEN stored_at IS NULL THEN 'landed' WHEN taken_at > stored_at THEN 'replaced'
        WHEN taken_at = stored_at THEN 'unchanged' ELSE 'stale' END AS action"""
    joined_df = latest_captures.join(
        _get_current_captures(warehouse), SCOPE_DAY_KEY, "left"
    )
    actions = checkpoint(
        joined_df.selectExpr(
            *SCOPE_DAY_KEY, "scope", action_expr, "version AS old_version"
        )
    )

    report = Report(warehouse, "delivery")
    outcomes = []

    def land_source(source_names: Sequence[str]) -> None:
        outcomes.append(sources[source_names[0]].land(inputs, warehouse))

    run_jobs_concurrently(
        warehouse, *(partial(report.isolate, [name], land_source) for name in sources)
    )
    outcomes.append(report.close())
    _, summary_df = run_concurrently(
        warehouse.spark,
        lambda: _log_failures(inputs, warehouse, outcomes),
        lambda: checkpoint(_join_stored_stats(actions, warehouse, sources)),
    )
    return Outcome.of_all("delivery", outcomes), summary_df


def build_capture_inventory(warehouse: Warehouse) -> DataFrame:
    """Return the current capture's timestamp and row count for each ingested ``source``, ``scope_id`` and date."""
    stored_keys = union_by_name(
        *(
            _select_scope_day_key(name, warehouse, source.stored(warehouse).read())
            for name, source in CAPTURE_SOURCES.items()
        )
    )
    inventory_df = _get_current_captures(warehouse).join(
        stored_keys.groupBy(SCOPE_DAY_KEY).count(), SCOPE_DAY_KEY, "left"
    )
    return inventory_df.selectExpr(
        *SCOPE_DAY_KEY, "stored_at", "zeroifnull(count) AS row_count"
    )


def _get_delivered_sources(inputs: Inputs) -> dict[str, CaptureSource]:
    sources = {
        name: source
        for name, source in CAPTURE_SOURCES.items()
        if inputs.has(source.table)
    }
    if not sources:
        raise ValueError(f"no captures in {inputs.folder}")
    return sources


def _select_scope_day_key(
    source_name: str, warehouse: Warehouse, df: DataFrame, *extra_exprs: str
) -> DataFrame:
    _, scope_col = CAPTURE_SOURCES[source_name].stamps(warehouse).key
    return df.selectExpr(
        f"'{source_name}' AS source",
        f"string({scope_col}) AS scope_id",
        "as_of_date",
        *extra_exprs,
    )


def _get_current_captures(warehouse: Warehouse) -> DataFrame:
    extra_exprs = ["timestamp_micros(stamp) AS stored_at", "version"]
    return union_by_name(
        *(
            _select_scope_day_key(
                name,
                warehouse,
                CAPTURE_SOURCES[name].stamps(warehouse).standing(),
                *extra_exprs,
            )
            for name in CAPTURE_SOURCES
        )
    )


def _join_stored_stats(
    actions: DataFrame, warehouse: Warehouse, source_names: Collection[str]
) -> DataFrame:
    dates = [
        row["as_of_date"]
        for row in collect_small(actions.select("as_of_date").distinct(), "dates")
    ]

    def read_stored_keys(source_name: str) -> DataFrame:
        return _select_scope_day_key(
            source_name,
            warehouse,
            CAPTURE_SOURCES[source_name].stored(warehouse).read_days(dates),
        )

    return (
        actions.join(_get_current_captures(warehouse), SCOPE_DAY_KEY, "left")
        .join(
            union_by_name(
                *map_concurrently(warehouse.spark, read_stored_keys, source_names)
            )
            .groupBy(SCOPE_DAY_KEY)
            .count(),
            SCOPE_DAY_KEY,
            "left",
        )
        .withColumn(
            "action",
            expr(
                "if(action = 'unchanged' AND version > old_version, 'extended', action)"
            ),
        )
        .selectExpr(
            "source",
            "scope",
            "as_of_date",
            "action",
            "stored_at",
            "zeroifnull(count) AS row_count",
        )
    )


def _log_failures(
    inputs: Inputs, warehouse: Warehouse, outcomes: list[Outcome]
) -> None:
    findings = union_by_name(
        *(findings_table(warehouse, outcome.job).read() for outcome in outcomes)
    )
    failures = findings.where(col("severity") == FAILURE)
    if inputs.has("portal_pulls"):
        pull_scope = to_json(struct(*pulls.PULL_KEYS), {"timeZone": "UTC"}).alias(
            "scope"
        )
        error_pages = pulls.filter_pages_by_feed(
            inputs.portal_pulls, pulls.USERS_FEED, pulls.CLAIMS_FEED
        ).dropna(subset="error")
        failed_pulls = error_pages.select(
            lit("pull_failed").alias("kind"), pull_scope, col("error").alias("detail")
        )
        failures = union_by_name(failures, failed_pulls.distinct())
    failure_log_table(warehouse).append(
        failures.withColumn("run_at", lit(datetime.now(timezone.utc)))
    )
