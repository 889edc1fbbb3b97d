"""Predefined export queries over a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from muster.plans.boards.captures import volunteer_boards
from muster.plans.exports import audits, registry, roster
from muster.plans.roster.layer import InterfaceLayer
from muster.plans.upserts.targets import filter_upsert_bases
from muster.program import RUN_DATE
from muster.sources.inputs import Inputs, InputSource


def export_roster(
    spark: SparkSession, data_dir: InputSource, run_date: date = RUN_DATE
) -> DataFrame:
    """Return all current and former portal users in export format, numbered in registration order."""
    inputs = Inputs(spark, data_dir)
    return roster.add_row_numbers(
        roster.build_roster_rows(
            inputs.user_snapshots, inputs.latest("shift_snapshots"), run_date
        )
    )


def unregistered_source_codes(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return source codes that meet the partner size threshold but have no enabled target, largest first."""
    inputs = Inputs(spark, data_dir)
    return registry.rank_source_codes(
        registry.find_unmapped_source_codes(
            inputs.latest("user_snapshots"), inputs.export_targets
        )
    )


def state_coverage(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Compare the states that have source data with those that have configured destinations."""
    inputs = Inputs(spark, data_dir)
    return registry.build_state_presence_flags(
        is_standard=registry.get_standard_states(spark),
        has_users=inputs.user_snapshots,
        has_shifts=inputs.shift_snapshots,
        has_upsert_target=filter_upsert_bases(inputs.base_sources),
        has_board=volunteer_boards(inputs.board_sources),
        has_export=inputs.export_targets.where(
            "enabled AND target_type = 'state'"
        ).selectExpr("target_key AS state"),
    ).selectExpr(
        "*",
        "has_users AND NOT has_export AS users_not_exported",
        "has_upsert_target AND NOT has_shifts AS target_without_shifts",
    )


def export_row_stability(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Report, per state and day, whether an export refresh moved rows out of alignment with partners' notes."""
    return audits.compute_row_stability(Inputs(spark, data_dir).user_snapshots)


def export_migration_diff(
    spark: SparkSession, data_dir: InputSource, run_date: date = RUN_DATE
) -> DataFrame:
    """Summarize the changes partners would see if exports used the cleaned roster."""
    layer = InterfaceLayer(Inputs(spark, data_dir), run_date)
    exported_roster = roster.build_roster_rows(
        layer.inputs.user_snapshots, layer.latest_claims, run_date
    )
    return audits.compute_migration_diff(exported_roster, layer.volunteer_roster)
