"""Predefined portal queries over a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from muster.plans.portal import accounts, claims, estimates, history, keys, pull_reports
from muster.plans.portal.pulls import CLAIMS_FEED, USERS_FEED
from muster.program import RUN_DATE
from muster.sources.inputs import Inputs, InputSource


def users_current(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return one row per person registered in each state's latest snapshot."""
    return accounts.get_current_accounts(
        Inputs(spark, data_dir).latest("user_snapshots")
    )


def shift_volunteers_current(
    spark: SparkSession, data_dir: InputSource, run_date: date = RUN_DATE
) -> DataFrame:
    """Aggregate current claims by raw email, producing the rows sent to the record bases."""
    return claims.aggregate_volunteers_by_raw_email(
        Inputs(spark, data_dir).latest("shift_snapshots"), run_date
    )


def shift_signups(
    spark: SparkSession, data_dir: InputSource, run_date: date = RUN_DATE
) -> DataFrame:
    """Return every current shift claim with normalized contact details and its claim time."""
    return claims.signups(Inputs(spark, data_dir).latest("shift_snapshots"), run_date)


def pull_status(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Report each state's daily pull status: delivered, failed, stopped reporting or never had data."""
    inputs = Inputs(spark, data_dir)
    snapshots = {
        USERS_FEED.name: inputs.user_snapshots,
        CLAIMS_FEED.name: inputs.shift_snapshots,
    }
    return pull_reports.compute_pull_statuses(inputs.portal_pulls, snapshots)


def pull_quality_report(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Report header drift, failed pages and invalid IDs in each raw pull, before they silently load as nulls."""
    return pull_reports.compute_pull_quality(Inputs(spark, data_dir).portal_pulls)


def yearly_volunteer_count(
    spark: SparkSession, data_dir: InputSource, year: int = RUN_DATE.year - 1
) -> DataFrame:
    """Count distinct volunteers with a shift in the given year, per state and nationwide."""
    return pull_reports.count_yearly_volunteers(
        Inputs(spark, data_dir).portal_pulls, year
    )


def shift_capacity_fill(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Report each shift's remaining capacity and whether the portal's own count matches the claims."""
    return pull_reports.compute_shift_capacity(Inputs(spark, data_dir).portal_pulls)


def roster_daily_flow(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Compute recruitment and churn per state between consecutive snapshots."""
    return history.compute_daily_churn(Inputs(spark, data_dir).user_snapshots)


def user_attribute_history(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Compact daily account snapshots into validity periods per person (SCD Type 2)."""
    return history.build_attribute_history(Inputs(spark, data_dir).user_snapshots)


def shift_claim_lifetimes(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Compute each claim's lifetime, inferring cancellations from rows missing in later snapshots."""
    return history.compute_claim_lifetimes(Inputs(spark, data_dir).shift_snapshots)


def snapshot_row_diff(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return account rows added, removed or duplicated between each state's last two snapshots."""
    return history.diff_last_two_snapshots(Inputs(spark, data_dir).user_snapshots)


def snapshot_regressions(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Find snapshot dates on which a state's rows went missing or were duplicated."""
    inputs = Inputs(spark, data_dir)
    return history.detect_snapshot_regressions(
        {"portal_users": inputs.user_snapshots, "portal_shifts": inputs.shift_snapshots}
    )


def identity_key_report(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Report the effect of email and phone normalization and the unmatched claimant count per join key."""
    inputs = Inputs(spark, data_dir)
    return keys.build_join_key_report(
        inputs.latest("user_snapshots"), inputs.latest("shift_snapshots")
    )


def unregistered_claimants(
    spark: SparkSession, data_dir: InputSource, run_date: date = RUN_DATE
) -> DataFrame:
    """Find claimants with no account in their shift's state. Extracts omit them or show them as inactive."""
    inputs = Inputs(spark, data_dir)
    return keys.find_claimants_without_account(
        inputs.latest("shift_snapshots"), inputs.user_snapshots, run_date
    )


def approx_claim_lead_time(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Compute approximate percentiles of the lead time in days between a claim and its shift."""
    return estimates.compute_lead_time_percentiles(
        Inputs(spark, data_dir).latest("shift_snapshots")
    )
