"""Ingest crawled training pages as daily signup snapshots."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from muster.jobs.landing import PagedLanding, SnapshotKeys
from muster.jobs.report import WARNING, Outcome, Report
from muster.plans.trainings import pages, signups
from muster.session import checkpoint
from muster.sources.inputs import SCHEMAS, Inputs
from muster.sources.page_archive import STATE_DAY_KEYS, PageArchive
from muster.sources.stamps import IngestionLog
from muster.sources.storage import SnapshotTable, Warehouse


def signup_table(warehouse: Warehouse) -> SnapshotTable:
    """Return the snapshot table of signups from all crawls."""
    return warehouse.snapshots("training_signups", signups.SIGNUP_SCHEMA, scope="state")


def crawl_archive(warehouse: Warehouse) -> PageArchive:
    """Return the archive of all crawled pages received so far."""
    return PageArchive(
        warehouse, "training_signups", SCHEMAS["training_pages"], ["path", "page_id"]
    )


class CrawlLanding(PagedLanding):
    """Builds each state-day's signups from all its pages. A refetched page replaces only the page at the same path."""

    def __init__(self, warehouse: Warehouse, report: Report):
        super().__init__(
            crawl_archive(warehouse),
            IngestionLog(warehouse, "training_signups", "state"),
            report,
        )
        self._table = signup_table(warehouse)

    def captures(self, pages_df: DataFrame) -> DataFrame:
        # Page ids increase with fetch time.
        return pages_df.groupBy(STATE_DAY_KEYS).agg(
            F.max("page_id").alias("stamp"), count("*").alias("parts")
        )

    def write(self, selected_df: DataFrame, snapshot_keys: SnapshotKeys) -> None:
        pages_df = self.archive.pages(snapshot_keys)
        rosters_df = checkpoint(signups.join_expected_rosters(pages_df))
        self._table.replace_snapshots(
            signups.build_signup_rows(rosters_df), snapshot_keys
        )
        _report_missing_rosters(pages_df, rosters_df, self.report)


def sync_trainings(
    inputs: Inputs, warehouse: Warehouse, states: Collection[str] | None = None
) -> Outcome:
    """Overwrite the signups of each state-day with new pages. A missing page is reported and affects only its rows."""
    report = Report(warehouse, "training_sync")
    CrawlLanding(warehouse, report).land(inputs.training_pages, states)
    return report.close()


def training_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the training signups of every crawl, and return the stored table."""
    warehouse = Warehouse.scratch(spark)
    sync_trainings(Inputs(spark, data_dir), warehouse)
    return signup_table(warehouse).read()


def _report_missing_rosters(
    pages_df: DataFrame, rosters_df: DataFrame, report: Report
) -> None:
    mismatched_df = signups.reconcile_counts(rosters_df).where("status = 'mismatch'")
    report.note_each(
        mismatched_df,
        WARNING,
        "total_differs",
        pages.TRAINING_KEYS,
        ["listed_total", "captured"],
    )
    report.note_each(
        pages.find_failed_list_pages(pages_df),
        WARNING,
        "missing_list_page",
        pages.PAGE_KEYS,
        ["page_id"],
    )
    no_show_page_df = rosters_df.where("NOT has_show_page")
    report.note_each(
        no_show_page_df,
        WARNING,
        "missing_show_page",
        pages.TRAINING_KEYS,
        ["training_name"],
    )
    no_roster_page_df = rosters_df.where("has_show_page AND fetched IS NOT TRUE")
    report.note_each(
        no_roster_page_df,
        WARNING,
        "missing_roster_page",
        pages.TRAINING_KEYS,
        ["training_name", "schedule_id"],
    )
