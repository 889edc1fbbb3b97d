"""Predefined upsert destination queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from muster.plans.upserts import duplicates, merging
from muster.plans.upserts.targets import (
    get_destination_records,
    load_targets,
    get_latest_target_runs,
    validate_upsert_keys,
)
from muster.sources.inputs import Inputs, InputSource


def upsert_plan(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Report which current shift volunteers would be inserted, updated or skipped at each destination."""
    inputs = Inputs(spark, data_dir)
    targets = load_targets(inputs.base_sources)
    validate_upsert_keys(targets)
    emails = (
        inputs.latest("shift_snapshots")
        .where("email <> ''")
        .select("state", "email")
        .distinct()
    )
    destination = get_destination_records(
        inputs.base_records, get_latest_target_runs(inputs.base_records, targets)
    )
    return merging.classify_upsert_actions(
        merging.build_upsert_candidates(emails, targets), destination
    ).select(merging.PLAN_COLUMNS)


def destination_duplicate_audit(
    spark: SparkSession, data_dir: InputSource
) -> DataFrame:
    """Report people with duplicate destination records and whether deleting one would orphan their reports."""
    inputs = Inputs(spark, data_dir)
    runs = get_latest_target_runs(
        inputs.base_records, load_targets(inputs.base_sources)
    )
    return duplicates.find_duplicate_groups(
        get_destination_records(inputs.base_records, runs)
    )
