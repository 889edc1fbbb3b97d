"""Predefined training queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from muster.plans.trainings import pages, signups
from muster.session import checkpoint
from muster.sources.inputs import Inputs, InputSource


def training_catalog(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return the trainings from every crawl, with host, role, quiz and sessions."""
    return pages.catalog(Inputs(spark, data_dir).training_pages)


def training_roster_entries(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return one typed row per attendee on each crawled roster page."""
    return pages.explode_roster_attendees(
        pages.parse_roster_pages(Inputs(spark, data_dir).training_pages)
    )


def training_count_reconciliation(
    spark: SparkSession, data_dir: InputSource
) -> DataFrame:
    """Compare each training's listed total with its captured signups to detect missing or truncated rosters."""
    return signups.reconcile_counts(
        signups.join_expected_rosters(Inputs(spark, data_dir).training_pages)
    )


def training_capture_summary(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return signup counts and completeness metrics per crawl and state."""
    return signups.summarize_captures(
        _with_signups(Inputs(spark, data_dir)).training_signups
    )


def training_signups_current(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return one row per current training registration in each state."""
    return signups.get_current_signups(
        _with_signups(Inputs(spark, data_dir)).latest("training_signups")
    )


def training_date_inference(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Infer course signup dates from account snapshots and report their lag behind the actual dates."""
    users = Inputs(spark, data_dir).user_snapshots
    return signups.infer_course_dates(users, training_signups_current(spark, data_dir))


def _with_signups(inputs: Inputs) -> Inputs:
    """Return the inputs with stored signups, falling back to parsing the pages once and checkpointing the result."""
    if inputs.has("training_signups"):
        return inputs
    parsed = signups.build_signup_rows(
        signups.join_expected_rosters(inputs.training_pages)
    )
    return inputs.with_frames(training_signups=checkpoint(parsed))
