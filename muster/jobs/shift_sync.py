"""End-to-end shift sync: land the claims, upsert each state's volunteers into its bases, and log the run."""

from collections.abc import Collection, Sequence
from dataclasses import astuple, dataclass, replace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from muster.jobs.destinations import flagged_key_log, merge_volunteers
from muster.jobs.landing import filter_by_states
from muster.jobs.portal_landing import (
    land_pulls,
    get_seeded_table,
    combine_with_archived_pages,
)
from muster.jobs.report import FAILURE, WARNING, Outcome, Report, format_error
from muster.operators.joins import union_by_name
from muster.operators.small import collect_small, create_local_df
from muster.plans.portal.pull_reports import compute_pull_statuses
from muster.plans.portal.pulls import CLAIMS_FEED
from muster.plans.upserts import merging
from muster.plans.upserts.targets import (
    UpsertTarget,
    load_targets,
    validate_upsert_keys,
)
from muster.program import RUN_DATE
from muster.sources.inputs import Inputs
from muster.sources.storage import SnapshotTable, Table, Warehouse

LOG_SCHEMA = """
    as_of_date date, stage string, scope string, state string, status string, rows_in bigint,
    rows_written bigint, prior_rows bigint, skipped_blank bigint, skipped_dupe_exact bigint,
    case_variants bigint, reason string"""

_EMPTY_UPSERT_COUNTS = dict(
    rows_in=0, rows_written=0, skipped_blank=0, skipped_dupe_exact=0, case_variants=0
)


@dataclass(frozen=True)
class LogEntry:
    """The status and row counts of one state's pull or one target's upsert, with the ``reason`` if it failed."""

    stage: str
    scope: str
    state: str
    status: str
    rows_in: int | None = None
    rows_written: int | None = None
    prior_rows: int | None = None
    skipped_blank: int | None = None
    skipped_dupe_exact: int | None = None
    case_variants: int | None = None
    reason: str | None = None


def sync_log_table(warehouse: Warehouse) -> Table:
    """Return the log table for all runs. Use ``run_at`` to look up the keys behind its counts in the flagged key log."""
    return warehouse.table(
        "shift_sync_log", f"run_at timestamp, {LOG_SCHEMA}", ["as_of_date"]
    )


class ShiftSync:
    """A single sync run, optionally limited to a subset of states."""

    def __init__(
        self,
        inputs: Inputs,
        warehouse: Warehouse,
        run_date: date = RUN_DATE,
        states: Collection[str] | None = None,
    ):
        self._inputs = inputs
        self._warehouse = warehouse
        self._run_date = run_date
        self._states = states
        self._report = Report(warehouse, "shift_sync")
        self._entries: list[LogEntry] = []
        self._plans: list[DataFrame] = []

    def run(self, landing_only: bool = False) -> Outcome:
        """Run the sync. Raises before any write if a target's field map is missing the email key."""
        started_at = datetime.now(timezone.utc)
        targets = load_targets(self._inputs.base_sources)
        validate_upsert_keys(targets)
        table = get_seeded_table(self._inputs, self._warehouse, CLAIMS_FEED)
        landed_states = self._land(table)
        if not landing_only:
            self._send(table.read(), targets, landed_states)
        try:
            self._store_log(started_at)
        except Exception as error:
            # The data is already written, so a failed telemetry write must not trigger a rerun of the sync.
            self._report.note(
                WARNING, "log_not_written", "shift_sync_log", format_error(error)
            )
        return self._report.close()

    def log(self) -> DataFrame:
        """Return this run's log entries, even if writing them to the log table failed."""
        rows = [(self._run_date, *astuple(entry)) for entry in self._entries]
        return create_local_df(self._warehouse.spark, rows, LOG_SCHEMA)

    def _land(self, table: SnapshotTable) -> set[str]:
        pages_df = filter_by_states(self._inputs.portal_pulls, self._states)
        run_date_pages_df = combine_with_archived_pages(
            pages_df, CLAIMS_FEED, self._warehouse, self._run_date
        )
        pulls = collect_small(
            compute_pull_statuses(run_date_pages_df, {CLAIMS_FEED.name: table.read()}),
            "pulled states",
        )
        unwritten_states = land_pulls(
            pages_df, CLAIMS_FEED, self._warehouse, self._report, self._states
        )
        landed_states = {
            pull["state"] for pull in pulls if pull["status"] != "failed"
        } - unwritten_states

        for pull in sorted(pulls, key=lambda pull: pull["state"]):
            state, row_count = pull["state"], pull["rows_in"]
            entry = LogEntry(
                "pull",
                state,
                state,
                pull["status"],
                row_count,
                row_count,
                pull["prior_rows"],
            )
            if entry.status == "regressed":
                self._report.note(
                    WARNING,
                    "regressed",
                    state,
                    f"no claims, after {entry.prior_rows} before",
                )
            if state not in landed_states:
                reason = self._report.reason(state, f"{state} {self._run_date}")
                entry = replace(
                    entry, status="failed", rows_written=None, reason=reason
                )
            self._entries.append(entry)
        return landed_states

    def _send(
        self,
        claims_df: DataFrame,
        targets: Sequence[UpsertTarget],
        landed_states: Collection[str],
    ) -> None:
        def upsert_targets(batch: Sequence[UpsertTarget]) -> None:
            records_df = self._inputs.or_empty("base_records")
            self._plans.append(
                merge_volunteers(
                    claims_df, records_df, batch, self._warehouse, self._run_date
                )
            )

        selected = [
            target
            for target in targets
            if self._states is None or target.state in self._states
        ]
        ready = [target for target in selected if self._is_ready(target, landed_states)]
        succeeded = self._report.isolate(
            ready, upsert_targets, lambda target: target.base_key
        )

        count_rows = (
            collect_small(
                merging.count_plan_actions(union_by_name(*self._plans)), "targets"
            )
            if self._plans
            else []
        )
        counts_by_base = {row.pop("base_key"): row for row in count_rows}
        for target in targets:
            entry = LogEntry(
                "upsert",
                target.base_key,
                target.state,
                "failed" if target in selected else "skipped",
            )
            if target in succeeded:
                entry = replace(
                    entry,
                    status="ok",
                    **counts_by_base.get(target.base_key, _EMPTY_UPSERT_COUNTS),
                )
            self._entries.append(
                replace(entry, reason=self._report.reason(target.base_key))
            )

    def _is_ready(self, target: UpsertTarget, landed_states: Collection[str]) -> bool:
        if target.state not in landed_states:
            self._report.note(
                FAILURE,
                "state_not_landed",
                target.base_key,
                f"{target.state} has no good pull today",
            )
        return target.state in landed_states

    def _store_log(self, started_at: datetime) -> None:
        audit_cols = {"run_at": lit(started_at), "as_of_date": lit(self._run_date)}
        sync_log_table(self._warehouse).append(self.log().withColumns(audit_cols))
        if self._plans:
            flagged_df = merging.get_flagged_keys(
                union_by_name(*self._plans).withColumns(audit_cols)
            )
            flagged_key_log(self._warehouse).append(flagged_df.withColumns(audit_cols))


def shift_sync_job(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the full shift sync and return its log, with one row per pulled state and one per upsert target."""
    sync = ShiftSync(Inputs(spark, data_dir), Warehouse.scratch(spark), run_date)
    sync.run()
    return sync.log().drop("reason")
