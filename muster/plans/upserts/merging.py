"""Plan the upsert action for each volunteer and destination, and apply it to the destination records.

Destination key matching is exact and case-sensitive. A key that matches multiple records is ambiguous,
so it is skipped. A key whose duplicate differs only in case is still written, but is flagged.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    lower,
    map_from_arrays,
    min_by,
    transform_values,
    try_element_at,
    when,
)

from muster.functions import json_text as json
from muster.functions.text import empty_as_null, trim
from muster.operators.sharing import fence
from muster.operators.small import materialize_if_small, filter_by_keys
from muster.operators.snapshots import with_running_max
from muster.plans.upserts.targets import (
    UpsertTarget,
    get_destination_records,
    create_targets_df,
    add_record_keys,
)

PLAN_COLUMNS = [
    "base_key",
    "email",
    "upsert_key",
    "exact_matches",
    "action",
    "record_id",
    "is_case_variant",
]
WRITE_ACTIONS = ["insert", "update"]

# An inserted record uses this prefix plus its key as a temporary id until the base assigns one.
NEW_RECORD_PREFIX = "new:"


def build_upsert_candidates(
    volunteers: DataFrame, targets: Sequence[UpsertTarget]
) -> DataFrame:
    """Return one row per volunteer and target in their state, with the ``values`` of the target's mapped fields."""
    string_values = array(*(col(name).cast("string") for name in volunteers.columns))
    return (
        volunteers.select(
            "state",
            "email",
            map_from_arrays(lit(volunteers.columns), string_values).alias("columns"),
        )
        .join(broadcast(create_targets_df(volunteers.sparkSession, targets)), "state")
        .withColumn(
            "values",
            transform_values(
                "column_by_field", lambda _, name: try_element_at("columns", name)
            ),
        )
        .select("base_key", "email", "values")
    )


def classify_upsert_actions(
    candidates: DataFrame,
    destination: DataFrame,
    scope_keys: Sequence[str] = ("base_key",),
) -> DataFrame:
    """Add an ``action`` to each candidate by matching its email to destination records within ``scope_keys``.

    Records are counted per key before the join, so a heavily duplicated key does not cause join fan-out.
    """
    keys = fence(
        add_record_keys(destination).select(
            *scope_keys, "record_id", trim("key").alias("upsert_key")
        )
    )
    exact_counts = fence(
        keys.where("upsert_key <> ''")
        .groupBy("upsert_key", *scope_keys)
        .agg(count("*").alias("exact_matches"), F.min("record_id").alias("record_id"))
    )
    case_insensitive_counts = exact_counts.groupBy(
        lower("upsert_key").alias("folded_key"), *scope_keys
    ).agg(F.sum("exact_matches").alias("folded_matches"))
    exact_matches = col("exact_matches")
    action = (
        when(col("upsert_key") == "", "skip_blank")
        .when(exact_matches > 1, "skip_dupe_exact")
        .when(exact_matches == 1, "update")
        .otherwise("insert")
    )
    return (
        candidates.withColumn("upsert_key", trim("email"))
        .withColumn("folded_key", lower("upsert_key"))
        .join(exact_counts, ["upsert_key", *scope_keys], "left")
        .join(case_insensitive_counts, ["folded_key", *scope_keys], "left")
        .fillna(0, ["exact_matches", "folded_matches"])
        .withColumns(
            {
                "action": action,
                "record_id": when(exact_matches == 1, col("record_id")),
                "is_case_variant": (exact_matches <= 1)
                & (col("folded_matches") > exact_matches),
            }
        )
        .drop("folded_key", "folded_matches")
    )


def apply_plan(plan: DataFrame, destination: DataFrame) -> DataFrame:
    """Apply the plan's writes and return every destination record with its ``outcome``.

    A write sets the mapped fields and clears those it has no value for. All other fields are managed by
    the base's users, so their values and JSON types are preserved.
    """
    planned_writes = plan.where(col("action").isin(WRITE_ACTIONS)).withColumn(
        "record_id", coalesce("record_id", concat(lit(NEW_RECORD_PREFIX), "upsert_key"))
    )
    # Deduplicate writes whose emails trim to the same key.
    writes = planned_writes.groupBy("record_id", "base_key").agg(
        min_by("values", "email").alias("values"), F.min("action").alias("action")
    )
    changes = transform_values(
        "values", lambda _, text: json.from_string(empty_as_null(text))
    )
    action = col("action")
    outcome = (
        when(action == "insert", "inserted")
        .when(action == "update", "updated")
        .otherwise("untouched")
    )
    updated_fields = json.update_members(json.parse_members("fields"), col("changes"))
    return destination.join(
        writes.withColumn("changes", changes), ["record_id", "base_key"], "full"
    ).select(
        "base_key",
        "record_id",
        outcome.alias("outcome"),
        when(action.isNull(), col("fields")).otherwise(updated_fields).alias("fields"),
    )


def explode_record_fields(records: DataFrame) -> DataFrame:
    """Explode merged destination records to one row per non-empty field."""
    return (
        records.withColumn("members", json.parse_members("fields"))
        .select(
            "base_key",
            col("record_id").alias("record_ref"),
            "outcome",
            inline(json.get_entries("members")),
        )
        .withColumnRenamed("name", "field_name")
        .withColumn("value", json.text(col("value")))
        .where("value <> ''")
    )


def count_plan_actions(plan: DataFrame) -> DataFrame:
    """Count the input, written, skipped and flagged rows per target."""
    action = col("action")
    return plan.groupBy("base_key").agg(
        count("*").alias("rows_in"),
        count_if(action.isin(WRITE_ACTIONS)).alias("rows_written"),
        count_if(action == "skip_blank").alias("skipped_blank"),
        count_if(action == "skip_dupe_exact").alias("skipped_dupe_exact"),
        count_if("is_case_variant").alias("case_variants"),
    )


def get_flagged_keys(plan: DataFrame) -> DataFrame:
    """Return the keys that need manual review, each with a ``reason``. The plan must have an ``as_of_date``."""
    reason = when(col("is_case_variant"), "case_variant").otherwise(
        "skipped_dupe_exact"
    )
    flagged = plan.where("action = 'skip_dupe_exact' OR is_case_variant")
    return flagged.select(
        "as_of_date", "base_key", "upsert_key", reason.alias("reason")
    ).distinct()


def build_historical_plans(
    claims: DataFrame,
    records: DataFrame,
    targets: Sequence[UpsertTarget],
    start_date: date,
) -> DataFrame:
    """Build a plan for each snapshot date on or after ``start_date``, against the destination as of that snapshot."""
    claims = claims.where(col("as_of_date") >= start_date)
    targets_df = broadcast(
        create_targets_df(claims.sparkSession, targets).drop("column_by_field")
    )
    target_dates = (
        claims.select("state", "as_of_date").distinct().join(targets_df, "state")
    )
    runs = materialize_if_small(
        with_running_max(target_dates, records, ["base_id"], "synced_at")
    )

    emails = (
        claims.where("email <> ''").select("state", "as_of_date", "email").distinct()
    )
    candidates = filter_by_keys(
        emails,
        runs.select("state", "as_of_date", "base_key", "synced_at"),
        prune_on="state",
    )
    return classify_upsert_actions(
        candidates, get_destination_records(records, runs), ["base_key", "synced_at"]
    )


def summarize_flagged_keys(flagged: DataFrame) -> DataFrame:
    """Deduplicate logged :func:`get_flagged_keys` rows per day and add the number of days each key was flagged."""
    partition_keys = ["base_key", "upsert_key", "reason"]
    daily_flags = flagged.select("as_of_date", *partition_keys).distinct()
    return daily_flags.withColumn(
        "days_flagged", count("*").over(Window.partitionBy(partition_keys))
    )
