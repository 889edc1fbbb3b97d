"""Predefined cross-system volunteer queries over a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from muster.parallel import run_concurrently
from muster.plans.bases import entities
from muster.plans.roster import activity, health, people, stitching
from muster.plans.roster.layer import InterfaceLayer
from muster.plans.trainings.queries import training_signups_current
from muster.program import RUN_DATE
from muster.sources.inputs import Inputs, InputSource


def volunteer_roster(
    spark: SparkSession, data_dir: InputSource, run_date: date = RUN_DATE
) -> DataFrame:
    """Return every volunteer ever seen in the portal, a base or a board, one row per state and email."""
    return InterfaceLayer(Inputs(spark, data_dir), run_date).volunteer_roster


def roster_portal_people(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return everyone who ever had a portal account, with their latest details and a bulk upload flag."""
    return InterfaceLayer(Inputs(spark, data_dir)).portal_people


def roster_self_adds(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return people who added themselves to a base and never had a portal account in that state."""
    layer = InterfaceLayer(Inputs(spark, data_dir))
    return people.exclude_known_people(layer.base_people, layer.inputs.user_snapshots)


def roster_board_people(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return people who appear only on volunteer boards."""
    layer = InterfaceLayer(Inputs(spark, data_dir))
    board_volunteers, base_volunteers = run_concurrently(
        spark,
        lambda: layer.board_people,
        lambda: layer.records_of(entities.SHIFTED_VOLUNTEERS, "email"),
    )
    return people.exclude_known_people(
        board_volunteers, layer.inputs.user_snapshots, base_volunteers
    )


def bulk_upload_hours(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Count registrations per state and hour, flagging hours with bulk uploads."""
    return people.count_hourly_registrations(
        InterfaceLayer(Inputs(spark, data_dir)).portal_profiles
    )


def volunteer_activity(
    spark: SparkSession, data_dir: InputSource, run_date: date = RUN_DATE
) -> DataFrame:
    """Return volunteer activity from all systems, one row per event."""
    return InterfaceLayer(Inputs(spark, data_dir), run_date).volunteer_activity


def volunteer_funnel(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Compute the funnel from signup to field work per state and recruiting partner."""
    layer = InterfaceLayer(Inputs(spark, data_dir))
    (
        (base_volunteers, *submissions),
        portal_volunteers,
        board_volunteers,
        claims,
        trainings,
    ) = run_concurrently(
        spark,
        lambda: layer.people_and_submissions,
        lambda: layer.portal_people,
        lambda: layer.board_people,
        lambda: layer.latest_claims,
        lambda: training_signups_current(spark, data_dir),
    )
    roster = people.build_merged_roster(
        portal_volunteers, base_volunteers, board_volunteers, claims, layer.run_date
    )
    return activity.compute_funnel(roster, trainings, *submissions)


def person_stitching(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Assign each person a single key across all their email addresses and states."""
    inputs = Inputs(spark, data_dir)
    return stitching.resolve_identities(inputs.user_snapshots, inputs.shift_snapshots)


def sync_health(
    spark: SparkSession, data_dir: InputSource, run_date: date = RUN_DATE
) -> DataFrame:
    """Report the freshness and size of each source's latest snapshot. Check this before relying on other views."""
    return InterfaceLayer(Inputs(spark, data_dir), run_date).sync_health


def interface_verification(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Validate view grain, cross-view consistency and contact formats per state."""
    layer = InterfaceLayer(Inputs(spark, data_dir))
    views = run_concurrently(
        spark,
        lambda: layer.volunteer_roster,
        lambda: layer.users_current,
        lambda: layer.shift_signups,
        lambda: layer.board_tasks.withColumnRenamed("parsed_email", "email"),
    )
    return health.check_view_invariants(*views)
