"""Source freshness and data quality checks for the published views."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    lit,
)

from muster.functions.identity import PERSON_KEY, PHONE_DIGITS
from muster.functions.text import SPACE
from muster.operators.joins import union_by_name
from muster.operators.small import filter_by_keys
from muster.plans.bases.history import get_table_dates
from muster.plans.boards.captures import Boards

# Sources are captured every morning, so yesterday's snapshot is the latest available until then.
FRESHNESS_THRESHOLD_DAYS = 1

_EMAIL_PATTERN = rf"^[^@{SPACE}]++@[^@{SPACE}]++\z"


def compute_snapshot_sizes(latest_snapshots: DataFrame) -> DataFrame:
    """Return the date and distinct row count of each state's latest portal snapshot."""
    return _compute_sizes(latest_snapshots.distinct(), ["state"], count("*"))


def compute_board_sizes(boards: Boards) -> DataFrame:
    """Return the date and task count of each board's latest capture that contains tasks."""
    return _compute_sizes(
        boards.current().task_copies(),
        ["state", "project_gid"],
        count_distinct("task_gid"),
    )


def compute_tracker_sizes(cell_counts: DataFrame) -> DataFrame:
    """Return the date and size of each tracker tab's latest snapshot, summing the pre-aggregated ``cell_count``."""
    return _compute_sizes(
        cell_counts,
        ["workbook_id", "phase"],
        F.sum("cell_count"),
        F.max("synced_at").alias("latest_sync"),
    )


def compute_base_sizes(
    registry: DataFrame, records: DataFrame, index: DataFrame
) -> DataFrame:
    """Return the date and record count of each base table's latest non-empty snapshot."""
    latest_dates = get_table_dates(registry, index).withColumnRenamed(
        "latest_date", "as_of_date"
    )
    return _compute_sizes(
        filter_by_keys(records, latest_dates, prune_on="as_of_date"),
        ["base_key", "table_key"],
        count_distinct("record_id"),
        F.max("synced_at").alias("latest_sync"),
    )


def compute_freshness(
    sizes_by_source: Mapping[str, DataFrame], run_date: date
) -> DataFrame:
    """Union the per-source snapshot sizes and add their staleness as of ``run_date``."""
    staleness = datediff(lit(run_date), "latest_as_of").cast("bigint")
    return union_by_name(
        *(
            df.withColumn("source", lit(source))
            for source, df in sizes_by_source.items()
        )
    ).select(
        "source",
        "scope",
        "latest_sync",
        "latest_as_of",
        "row_count",
        staleness.alias("staleness_days"),
        (staleness <= FRESHNESS_THRESHOLD_DAYS).alias("is_fresh"),
    )


def check_view_invariants(
    roster: DataFrame,
    current_users: DataFrame,
    signups: DataFrame,
    board_tasks: DataFrame,
) -> DataFrame:
    """Check cross-view invariants per state. Failures are counted, not raised.

    Every check is evaluated at person grain, so the views are aggregated by person in a single pass.
    """
    count_columns = [
        "listed",
        "active",
        "phones",
        "short_phones",
        "registered",
        "claims",
        "tasks",
    ]
    person_counts = (
        union_by_name(
            roster.selectExpr(
                *PERSON_KEY,
                "true AS listed",
                "in_portal AND is_active AS active",
                "phone IS NOT NULL AS phones",
                f"length(phone) <> {PHONE_DIGITS} AS short_phones",
            ),
            current_users.selectExpr(*PERSON_KEY, "true AS registered"),
            signups.selectExpr(*PERSON_KEY, "email IS NOT NULL AS claims"),
            board_tasks.selectExpr(*PERSON_KEY, "true AS tasks"),
        )
        .groupBy(PERSON_KEY)
        .agg(*(count_if(column).alias(column) for column in count_columns))
        .withColumn("well_formed", col("email").rlike(_EMAIL_PATTERN))
    )
    # Each check maps to a pair of per-person SQL expressions: (items checked, items failed).
    checks = {
        "roster_grain": ("listed > 0", "listed > 1"),
        "active_matches_current": (
            "active + registered > 0",
            "(active > 0) <> (registered > 0)",
        ),
        "email_shape": ("listed", "if(well_formed, 0, listed)"),
        "phone_shape": ("phones", "short_phones"),
        "claimant_on_roster": ("claims > 0", "claims > 0 AND listed = 0"),
        "board_email_on_roster": (
            "if(email IS NULL, 0, tasks)",
            "if(email IS NULL OR listed > 0, 0, tasks)",
        ),
        "board_has_email": ("tasks", "if(email IS NULL, tasks, 0)"),
    }
    aggregations = (
        expr(
            f"struct(sum(bigint({checked_sql})) AS checked, sum(bigint({failures_sql})) AS failures)"
        ).alias(name)
        for name, (checked_sql, failures_sql) in checks.items()
    )
    return (
        person_counts.groupBy("state")
        .agg(*aggregations)
        .unpivot("state", list(checks), "check_name", "result")
        .selectExpr("check_name", "state", "result.*", "result.failures = 0 AS passed")
        .where("checked > 0")
    )


def _compute_sizes(
    df: DataFrame, scope_columns: list[str], count_expr: Column, *extra_aggs: Column
) -> DataFrame:
    sizes = df.groupBy(scope_columns).agg(
        F.max("as_of_date").alias("latest_as_of"),
        count_expr.alias("row_count"),
        *extra_aggs,
    )
    return sizes.withColumn("scope", concat_ws("__", *scope_columns)).drop(
        *scope_columns
    )
