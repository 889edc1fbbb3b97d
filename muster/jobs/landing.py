"""Shared logic for landing pending snapshots, each keyed by date and scope."""

from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct

from muster.jobs.report import FAILURE, WARNING, Report
from muster.operators.joins import union_by_name
from muster.operators.small import collect_in_batches, collect_small, create_local_df
from muster.operators.snapshots import deduplicate_by_key
from muster.sources.page_archive import (
    STATE_DAY_KEYS,
    STATE_DAY_SCHEMA,
    PageArchive,
    StateDays,
    filter_by_state_days,
)
from muster.sources.stamps import IngestionLog

SnapshotKeys = list[tuple[date, str]]
SnapshotWriter = Callable[[DataFrame, SnapshotKeys], None]

IS_CONTINUED = "stamp = replaces"
"""SQL predicate: the pending capture continues the one already landed, so its existing rows must be preserved."""


def filter_by_states(df: DataFrame, states: Collection[str] | None) -> DataFrame:
    """Filter to the given states, or return all rows if ``states`` is None."""
    return df if states is None else df.where(col("state").isin(sorted(states)))


def land_pending_captures(
    captures: DataFrame,
    ingestion_log: IngestionLog,
    report: Report,
    write: SnapshotWriter,
    unfinished: StateDays = (),
) -> set[str]:
    """Store the pending captures using ``write`` and return the scopes whose writes failed.

    ``write`` receives batches of ``captures`` rows and their (date, scope) keys, oldest dates first and small enough
    to collect to the driver. A snapshot with a null ``stamp`` has no usable capture and is reported. It is written
    only to roll back a previously landed capture. ``unfinished`` snapshots are written regardless of the ingestion log.
    """
    pending, (_, scope_column) = (
        ingestion_log.due(captures, unfinished),
        ingestion_log.key,
    )

    def needs_write(row: dict) -> bool:
        return (
            row["stamp"] is not None
            or row["replaces"] is not None
            or (row["as_of_date"], row[scope_column]) in unfinished
        )

    def land_batch(rows: list[dict]) -> set[str]:
        def land_scopes(scopes: Sequence[str]) -> None:
            selected_scopes = set(scopes)
            selected_rows = [
                row for row in rows if row[scope_column] in selected_scopes
            ]
            selected_df = create_local_df(
                pending.sparkSession,
                [row.values() for row in selected_rows],
                pending.schema,
            )
            write(
                selected_df,
                [(row["as_of_date"], row[scope_column]) for row in selected_rows],
            )
            ingestion_log.record(selected_df.coalesce(1))

        scopes = {row[scope_column] for row in rows}
        return scopes - set(report.isolate(sorted(scopes), land_scopes))

    failed_scopes = set()
    for batch in collect_in_batches(pending, ingestion_log.key):
        for row in batch:
            snapshot_label = f"{row[scope_column]} {row['as_of_date']}"
            if row["stamp"] is None:
                report.note(
                    FAILURE,
                    "no_good_pull",
                    snapshot_label,
                    "every pull had a failed page",
                )
            elif row["replaces"] in row.get("withdrawn", ()):
                report.note(
                    WARNING,
                    "pull_withdrawn",
                    snapshot_label,
                    "a late page failed, so another pull stands",
                )
        failed_scopes |= land_batch(list(filter(needs_write, batch)))
    return failed_scopes


def filter_scope_days(
    captures: DataFrame, ingestion_log: IngestionLog, condition: str
) -> SnapshotKeys:
    """Return the (date, scope) keys of the captures in a :func:`land_pending_captures` batch that match ``condition``."""
    return [
        tuple(row)
        for row in captures.where(condition).select(ingestion_log.key).collect()
    ]


class PagedLanding:
    """Base class for landing paginated captures, whose pages may arrive in any batches, out of order or repeatedly.

    New pages are written to the ``archive`` first, then each affected state-day is resolved from all of its pages.
    In-progress state-days are recorded up front, so after an interruption the next run completes them regardless of
    its input. Subclasses define how a state-day's pages become a snapshot.
    """

    def __init__(
        self, archive: PageArchive, ingestion_log: IngestionLog, report: Report
    ):
        self.archive = archive
        self.stamps = ingestion_log
        self.report = report

    def captures(self, pages: DataFrame) -> DataFrame:
        """Return the capture to use for each state-day in ``pages``, in the format :class:`IngestionLog` expects."""
        raise NotImplementedError

    def write(self, captures: DataFrame, state_days: SnapshotKeys) -> None:
        """Store the subset of :meth:`captures` selected for ``state_days``."""
        raise NotImplementedError

    def prepare(self, state_days: StateDays) -> None:
        """Hook called before the first pages of these state-days are archived."""

    def land(
        self, incoming_pages: DataFrame, states: Collection[str] | None = None
    ) -> set[str]:
        """Land the incoming pages, optionally limited to ``states``, and return the states whose writes failed."""
        page_keys = incoming_pages.select(
            *STATE_DAY_KEYS, struct(*self.archive.key).alias("page")
        )
        unfinished = create_local_df(
            incoming_pages.sparkSession, self.archive.unfinished(), STATE_DAY_SCHEMA
        )
        has_duplicates = (count("page") > count_distinct("page")).alias("has_copies")
        affected_days = (
            filter_by_states(union_by_name(page_keys, unfinished), states)
            .groupBy(STATE_DAY_KEYS)
            .agg(has_duplicates)
        )

        failed_states = set()
        for batch in collect_in_batches(affected_days, STATE_DAY_KEYS):
            unique_pages = (
                deduplicate_by_key(incoming_pages, self.archive.key)
                if any(row["has_copies"] for row in batch)
                else incoming_pages
            )
            failed_states |= self._land_days(
                unique_pages, {(row["as_of_date"], row["state"]) for row in batch}
            )
        return failed_states

    def _land_days(
        self, incoming_pages: DataFrame, affected_days: set[tuple[date, str]]
    ) -> set[str]:
        def get_state_days(states: Collection[str]) -> set[tuple[date, str]]:
            return {(day, state) for day, state in state_days if state in states}

        def archive_pages(states: Sequence[str]) -> None:
            self.prepare(get_state_days(states) - already_archived)
            self.archive.keep(incoming_pages, get_state_days(states))

        already_archived, expired = self._begun_and_expired(affected_days)
        for day, state in sorted(expired):
            self.report.note(
                WARNING,
                "pages_expired",
                f"{state} {day}",
                "its kept pages are gone, so its rows stay",
            )
        state_days = affected_days - expired
        unfinished = self.archive.unfinished() - expired
        states = {state for _, state in state_days}

        self.archive.set_unfinished(unfinished | state_days)
        archived_states = set(self.report.isolate(sorted(states), archive_pages))
        captures = self.captures(self.archive.pages(get_state_days(archived_states)))
        landed_states = archived_states - land_pending_captures(
            captures, self.stamps, self.report, self.write, unfinished & state_days
        )
        self.archive.set_unfinished(
            (unfinished | state_days) - get_state_days(landed_states)
        )
        return states - landed_states

    def _begun_and_expired(self, state_days: StateDays) -> tuple[set, set]:
        """Return the state-days that have archived pages, and those landed from pages that have since expired."""
        if not self.stamps.table.exists() and not self.archive.table.exists():
            return set(), set()
        archived = self.archive.manifest(state_days).select(
            *STATE_DAY_KEYS, lit(True).alias("is_kept")
        )
        known_days = union_by_name(
            archived,
            filter_by_state_days(self.stamps.table.read(), state_days).select(
                STATE_DAY_KEYS
            ),
        ).distinct()
        statuses = [
            tuple(row.values())
            for row in collect_small(
                known_days.groupBy(STATE_DAY_KEYS).agg(F.max("is_kept")), "days"
            )
        ]
        return {row[:2] for row in statuses if row[2]}, {
            row[:2] for row in statuses if not row[2]
        }
