"""Land the portal's CSV pulls as dated snapshots, one per state and day."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from muster.functions.times import utc_date
from muster.jobs.landing import PagedLanding, SnapshotKeys, filter_scope_days
from muster.jobs.publish import refresh_views
from muster.jobs.report import Outcome, Report
from muster.operators.joins import union_by_name
from muster.operators.small import collect_small
from muster.plans.portal import pulls
from muster.plans.portal.pulls import CLAIMS_FEED, USERS_FEED, Feed
from muster.sources.inputs import SCHEMAS, Inputs
from muster.sources.page_archive import PageArchive, StateDays
from muster.sources.stamps import IngestionLog
from muster.sources.storage import SnapshotTable, Warehouse

SNAPSHOT_TABLE_BY_FEED = {
    USERS_FEED.name: "user_snapshots",
    CLAIMS_FEED.name: "shift_snapshots",
}


def snapshot_table(warehouse: Warehouse, feed: Feed) -> SnapshotTable:
    """Return a feed's snapshot table."""
    name = SNAPSHOT_TABLE_BY_FEED[feed.name]
    return warehouse.snapshots(name, SCHEMAS[name], scope="state")


def pull_stamps(warehouse: Warehouse, feed: Feed) -> IngestionLog:
    """Return the ingestion log that records which pull was landed for each of a feed's state-days."""
    return IngestionLog(warehouse, SNAPSHOT_TABLE_BY_FEED[feed.name], "state")


def pull_archive(warehouse: Warehouse, feed: Feed) -> PageArchive:
    """Return the archive of all pages delivered for a feed."""
    schema = f"{SCHEMAS['portal_pulls']}, as_of_date date"
    return PageArchive(
        warehouse, SNAPSHOT_TABLE_BY_FEED[feed.name], schema, ["pulled_at", "page_id"]
    )


def get_seeded_table(inputs: Inputs, warehouse: Warehouse, feed: Feed) -> SnapshotTable:
    """Return the :func:`snapshot_table`, seeding it with the input history on the first run."""
    table = snapshot_table(warehouse, feed)
    name = SNAPSHOT_TABLE_BY_FEED[feed.name]
    table.seed(inputs.or_empty(name))
    return table


class PullLanding(PagedLanding):
    """Lands the latest successful pull for each state-day, falling back to the seeded rows if there is none."""

    def __init__(self, feed: Feed, warehouse: Warehouse, report: Report):
        super().__init__(
            pull_archive(warehouse, feed), pull_stamps(warehouse, feed), report
        )
        self._feed = feed
        self._table = snapshot_table(warehouse, feed)
        self._displaced = warehouse.snapshots(
            f"displaced/{SNAPSHOT_TABLE_BY_FEED[feed.name]}",
            self._table.schema,
            "state",
        )

    def prepare(self, state_days: StateDays) -> None:
        """Back up seeded rows before archiving a state-day's first page, since the pull replacing them may still fail."""
        if seeded_days := self._table.snapshots(
            {day for day, _ in state_days}
        ).intersection(state_days):
            self._displaced.replace_partitions(self._table.read_snapshots(seeded_days))

    def captures(self, pages: DataFrame) -> DataFrame:
        return pulls.get_daily_captures(pages)

    def write(self, captures: DataFrame, state_days: SnapshotKeys) -> None:
        snapshot_df = pulls.build_snapshot_rows(
            self.archive.pages(state_days), captures, self._feed
        )
        if rollback_days := filter_scope_days(captures, self.stamps, "stamp IS NULL"):
            snapshot_df = union_by_name(
                snapshot_df, self._displaced.read_snapshots(rollback_days)
            )
        self._table.replace_snapshots(snapshot_df, state_days)


def land_pulls(
    pages: DataFrame,
    feed: Feed,
    warehouse: Warehouse,
    report: Report,
    states: Collection[str] | None = None,
) -> set[str]:
    """Overwrite each state-day with its latest successful pull, using the pages from all deliveries so far.

    An empty pull is a valid result and clears its state-day. If no pull succeeded, the portal's contents
    are unknown, so the seeded rows are used and the state-day is reported as failed.
    Returns the states whose writes failed.
    """
    failed_states = PullLanding(feed, warehouse, report).land(
        _get_dated_pages(pages, feed), states
    )
    refresh_views(warehouse, report, SNAPSHOT_TABLE_BY_FEED[feed.name])
    return failed_states


def combine_with_archived_pages(
    pages: DataFrame, feed: Feed, warehouse: Warehouse, as_of_date: date
) -> DataFrame:
    """Return the incoming pages for one date, combined with the archived pages for the same date and states."""
    incoming_pages = _get_dated_pages(pages, feed).where(
        col("as_of_date") == as_of_date
    )
    archive = pull_archive(warehouse, feed)
    if not archive.table.day_folders([as_of_date]):
        return incoming_pages
    state_days = {
        (as_of_date, row["state"])
        for row in collect_small(
            incoming_pages.select("state").distinct(), "pulled states"
        )
    }
    return union_by_name(
        archive.pages(state_days), archive.unseen(incoming_pages, state_days)
    )


def sync_users(
    inputs: Inputs, warehouse: Warehouse, states: Collection[str] | None = None
) -> Outcome:
    """Land the account pulls, optionally limited to ``states``."""
    return _land_feed(
        inputs, warehouse, USERS_FEED, states, Report(warehouse, "user_sync")
    )


def land_shifts(
    inputs: Inputs, warehouse: Warehouse, states: Collection[str] | None = None
) -> Outcome:
    """Land the shift claim pulls, optionally limited to ``states``, without syncing them downstream."""
    return _land_feed(
        inputs, warehouse, CLAIMS_FEED, states, Report(warehouse, "shift_landing")
    )


def user_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the account pulls on top of the account history, and return the full snapshot table."""
    warehouse = Warehouse.scratch(spark)
    sync_users(Inputs(spark, data_dir), warehouse)
    return snapshot_table(warehouse, USERS_FEED).read()


def shift_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the claim pulls on top of the claim history, and return the full snapshot table."""
    warehouse = Warehouse.scratch(spark)
    land_shifts(Inputs(spark, data_dir), warehouse)
    return snapshot_table(warehouse, CLAIMS_FEED).read()


def _get_dated_pages(pages: DataFrame, feed: Feed) -> DataFrame:
    return pulls.filter_pages_by_feed(pages, feed).withColumn(
        "as_of_date", utc_date("pulled_at")
    )


def _land_feed(
    inputs: Inputs,
    warehouse: Warehouse,
    feed: Feed,
    states: Collection[str] | None,
    report: Report,
) -> Outcome:
    get_seeded_table(inputs, warehouse, feed)
    land_pulls(inputs.portal_pulls, feed, warehouse, report, states)
    return report.close()
