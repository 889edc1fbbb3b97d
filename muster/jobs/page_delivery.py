"""Land a delivery of portal pages, which may contain any part of a pull or crawl, and report page counts."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from muster.functions.identity import norm_email
from muster.jobs import portal_landing, training_sync
from muster.jobs.report import Outcome
from muster.operators.joins import union_by_name
from muster.plans.portal.pulls import CLAIMS_FEED, USERS_FEED, Feed
from muster.sources.inputs import Inputs
from muster.sources.page_archive import PageArchive
from muster.sources.storage import SnapshotTable, Warehouse


@dataclass(frozen=True)
class PagedSource:
    """A paginated source: its input ``table``, landing job, page archive and snapshot table."""

    table: str
    land: Callable[[Inputs, Warehouse], Outcome]
    archive: Callable[[Warehouse], PageArchive]
    stored: Callable[[Warehouse], SnapshotTable]


def _build_pull_source(
    feed: Feed, landing_job: Callable[[Inputs, Warehouse], Outcome]
) -> PagedSource:
    storage_factories = (
        partial(factory, feed=feed)
        for factory in (portal_landing.pull_archive, portal_landing.snapshot_table)
    )
    return PagedSource("portal_pulls", landing_job, *storage_factories)


PAGED_SOURCES = {
    USERS_FEED.name: _build_pull_source(USERS_FEED, portal_landing.sync_users),
    CLAIMS_FEED.name: _build_pull_source(CLAIMS_FEED, portal_landing.land_shifts),
    "trainings": PagedSource(
        "training_pages",
        training_sync.sync_trainings,
        training_sync.crawl_archive,
        training_sync.signup_table,
    ),
}


def land_pages(inputs: Inputs, warehouse: Warehouse) -> Outcome:
    """Land the incoming account, claim and training pages together with previously archived pages."""
    available_sources = [
        source for source in PAGED_SOURCES.values() if inputs.has(source.table)
    ]
    if not available_sources:
        raise ValueError(f"no pages in {inputs.folder}")
    return Outcome.of_all(
        "page_delivery",
        [source.land(inputs, warehouse) for source in available_sources],
    )


def build_page_inventory(warehouse: Warehouse) -> DataFrame:
    """Count pages, stored rows and distinct people for each ``source``, state and date that has archived pages."""
    group_keys = ["source", "state", "as_of_date"]

    def union_sources(read: Callable[[PagedSource], DataFrame]) -> DataFrame:
        return union_by_name(
            *(
                read(source).withColumn("source", lit(name))
                for name, source in PAGED_SOURCES.items()
            )
        )

    pages = union_sources(
        lambda source: source.archive(warehouse).table.read().select(group_keys[1:])
    )
    records = union_sources(
        lambda source: source.stored(warehouse).read().select(*group_keys[1:], "email")
    )
    people_count = count_distinct(norm_email("email"))
    counts = records.groupBy(group_keys).agg(
        count("*").alias("row_count"), people_count.alias("people")
    )
    return (
        pages.groupBy(group_keys)
        .agg(count("*").alias("pages"))
        .join(counts, group_keys, "left")
        .fillna(0)
    )
