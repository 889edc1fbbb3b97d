"""Jobs that merge volunteers into the destination tables, normalize their keys, and monitor flagged keys."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from muster.operators.small import broadcast_if_small, materialize_if_small
from muster.plans.portal.accounts import latest
from muster.plans.portal.claims import aggregate_volunteers_by_raw_email
from muster.plans.upserts import duplicates, merging
from muster.plans.upserts.targets import (
    UpsertTarget,
    get_destination_records,
    load_targets,
    get_latest_target_runs,
    validate_upsert_keys,
    add_record_keys,
)
from muster.program import RUN_DATE
from muster.session import checkpoint
from muster.sources.inputs import Inputs
from muster.sources.storage import Table, Warehouse
from muster.sources.versioned import VersionedTable

MONITORING_WINDOW = timedelta(days=7)

_RECORD_SCHEMA = "base_key string, synced_at timestamp, record_id string, fields string"


def merged_table(warehouse: Warehouse) -> Table:
    """Return the table of each target's records after the latest merge. ``synced_at`` identifies the source capture."""
    return warehouse.table(
        "destinations",
        f"{_RECORD_SCHEMA}, outcome string, merged_at timestamp",
        ["base_key"],
    )


def rekeyed_table(warehouse: Warehouse) -> VersionedTable:
    """Return the table of each target's records with normalized keys and the action applied to each record."""
    schema = f"{_RECORD_SCHEMA}, key_field string, old_key string, action string"
    return warehouse.versioned("rekeyed_destinations", schema)


def flagged_key_log(warehouse: Warehouse) -> Table:
    """Return the log of skipped or flagged keys. Each key gets its own row because the number per run is unbounded."""
    schema = "run_at timestamp, as_of_date date, base_key string, upsert_key string, reason string"
    return warehouse.table("shift_sync_log_keys", schema, ["as_of_date"])


def merge_volunteers(
    claims: DataFrame,
    records: DataFrame,
    targets: Sequence[UpsertTarget],
    warehouse: Warehouse,
    run_date: date,
) -> DataFrame:
    """Upsert the current volunteers in ``claims`` into the targets' stored tables and return the upsert plan."""
    validate_upsert_keys(targets)
    table = merged_table(warehouse)
    runs = materialize_if_small(
        _get_latest_runs(
            get_latest_target_runs(records, targets).drop("column_by_field"), table
        )
    )
    destination = _get_current_records(records, runs, table)

    claims = claims.where(
        col("state").isin(sorted({target.state for target in targets}))
    )
    candidates = merging.build_upsert_candidates(
        aggregate_volunteers_by_raw_email(latest(claims), run_date), targets
    )
    plan = checkpoint(merging.classify_upsert_actions(candidates, destination))

    now = datetime.now(timezone.utc)
    merge_metadata = broadcast_if_small(
        runs.select("base_key", "synced_at", lit(now).alias("merged_at"))
    )
    table.rewrite(
        merging.apply_plan(plan, destination).join(merge_metadata, "base_key")
    )
    is_target = col("base_key").isin([target.base_key for target in targets])
    table.empty_partitions(is_target & (col("merged_at") != now))
    return plan


def merge_all(
    inputs: Inputs, warehouse: Warehouse, run_date: date = RUN_DATE
) -> DataFrame:
    """Merge the existing claim snapshots into every target and return the action counts per target."""
    targets = load_targets(inputs.base_sources)
    plan = merge_volunteers(
        inputs.shift_snapshots, inputs.base_records, targets, warehouse, run_date
    )
    return merging.count_plan_actions(plan)


def rekey_destinations(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Store every target's records with keys normalized where safe, and return each record's old and new key."""
    runs = get_latest_target_runs(
        inputs.base_records, load_targets(inputs.base_sources)
    )
    table = rekeyed_table(warehouse)
    table.replace(
        duplicates.normalize_record_keys(
            get_destination_records(inputs.base_records, runs)
        )
    )
    return add_record_keys(table.read()).selectExpr(
        "base_key", "record_id", "old_key", "key AS new_key", "action"
    )


def backfill_key_log(inputs: Inputs, warehouse: Warehouse, since: date) -> None:
    """Log the keys that a sync would have flagged for each snapshot date on or after ``since``."""
    targets = load_targets(inputs.base_sources)
    validate_upsert_keys(targets)
    flagged = merging.get_flagged_keys(
        merging.build_historical_plans(
            inputs.shift_snapshots, inputs.base_records, targets, since
        )
    )
    flagged_key_log(warehouse).append(
        flagged.withColumn("run_at", lit(datetime.now(timezone.utc)))
    )


def get_recently_flagged(warehouse: Warehouse, since: date) -> DataFrame:
    """Return the logged volunteers whose records remain stale or have a duplicate key that differs only in case."""
    return merging.summarize_flagged_keys(
        flagged_key_log(warehouse).read().where(col("as_of_date") >= since)
    )


def upsert_merge(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Upsert the current shift volunteers into every destination and return the stored record fields."""
    warehouse = Warehouse.scratch(spark)
    merge_all(Inputs(spark, data_dir), warehouse, run_date)
    return merging.explode_record_fields(merged_table(warehouse).read())


def destination_rekey_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate destination records to normalized email keys, skipping those that need a manual merge."""
    return rekey_destinations(Inputs(spark, data_dir), Warehouse.scratch(spark))


def skipped_keys_monitor(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Backfill the flagged key log for the past week and return each key with the number of days it was flagged."""
    warehouse = Warehouse.scratch(spark)
    since = run_date - MONITORING_WINDOW
    backfill_key_log(Inputs(spark, data_dir), warehouse, since)
    return get_recently_flagged(warehouse, since)


def _get_latest_runs(input_runs: DataFrame, table: Table) -> DataFrame:
    """Return each target's latest capture: the source of its stored records, unless the input has a newer one."""
    if not table.exists():
        return input_runs
    stored_runs = (
        table.read_settled().groupBy("base_key").agg(F.max("synced_at").alias("origin"))
    )
    runs = input_runs.join(stored_runs, "base_key", "left")
    return runs.withColumn("synced_at", greatest("synced_at", "origin")).drop("origin")


def _get_current_records(
    records: DataFrame, runs: DataFrame, table: Table
) -> DataFrame:
    """Return each target's stored records if they derive from its latest capture, otherwise that capture's records.

    Starting from the stored table lets a rerun match the records that the first run inserted.
    """
    captured = get_destination_records(records, runs)
    if not table.exists():
        return captured
    latest_runs = broadcast_if_small(
        runs.selectExpr("base_key", "key_field", "synced_at AS newest_run")
    )
    stored = (
        table.read_settled()
        .join(latest_runs, "base_key")
        .where("synced_at <=> newest_run")
    )
    stored_base_keys = broadcast_if_small(stored.select("base_key").distinct())
    return stored.select(captured.columns).unionByName(
        captured.join(stored_base_keys, "base_key", "left_anti")
    )
