"""Restartable daily pipeline that runs the capture jobs followed by the export."""

import logging
from collections.abc import Callable, Collection
from datetime import date
from functools import partial
from itertools import groupby
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from muster.jobs.base_capture import BaseCapture
from muster.jobs.board_capture import capture_boards, task_table
from muster.jobs.landed import with_landed_tables, with_landed_users
from muster.jobs.portal_landing import land_shifts, snapshot_table, sync_users
from muster.jobs.publish import run_jobs_concurrently
from muster.jobs.report import Outcome
from muster.jobs.tracker_capture import capture_trackers, cell_table
from muster.jobs.training_sync import signup_table, sync_trainings
from muster.jobs.volunteer_export import export_volunteers, volunteer_extracts
from muster.operators.joins import union_by_name
from muster.operators.small import collect_small, create_local_df
from muster.plans.portal.pulls import CLAIMS_FEED, USERS_FEED
from muster.program import RUN_DATE
from muster.sources.inputs import Inputs
from muster.sources.storage import Table, Warehouse

log = logging.getLogger(__name__)

LEDGER_SCHEMA = """
    run_date date, step_no int, job string, status string, row_count bigint, failed_scopes bigint, failures bigint"""

Step = Callable[[Inputs, Warehouse, date], tuple[Outcome, int]]
"""A callable that runs a job and returns its outcome and its stored row count after the run."""


def _run_boards_step(
    inputs: Inputs, warehouse: Warehouse, _: date
) -> tuple[Outcome, int]:
    return capture_boards(inputs, warehouse), task_table(warehouse).read().count()


def _run_trackers_step(
    inputs: Inputs, warehouse: Warehouse, _: date
) -> tuple[Outcome, int]:
    return capture_trackers(inputs, warehouse), cell_table(warehouse).read().count()


def _run_trainings_step(
    inputs: Inputs, warehouse: Warehouse, _: date
) -> tuple[Outcome, int]:
    return sync_trainings(inputs, warehouse), signup_table(warehouse).read().count()


def _run_shifts_step(
    inputs: Inputs, warehouse: Warehouse, _: date
) -> tuple[Outcome, int]:
    return (
        land_shifts(inputs, warehouse),
        snapshot_table(warehouse, CLAIMS_FEED).read().count(),
    )


def _run_users_step(
    inputs: Inputs, warehouse: Warehouse, _: date
) -> tuple[Outcome, int]:
    return (
        sync_users(inputs, warehouse),
        snapshot_table(warehouse, USERS_FEED).read().count(),
    )


def _run_bases_step(
    inputs: Inputs, warehouse: Warehouse, _: date
) -> tuple[Outcome, int]:
    capture = BaseCapture(with_landed_users(inputs, warehouse), warehouse)
    outcome = capture.run()
    record_id_dfs = [df.select("_record_id") for df in capture.stored_tables().values()]
    return outcome, union_by_name(*record_id_dfs).count() if record_id_dfs else 0


def _run_export_step(
    inputs: Inputs, warehouse: Warehouse, run_date: date
) -> tuple[Outcome, int]:
    outcome = export_volunteers(
        with_landed_tables(inputs, warehouse), warehouse, run_date
    )
    return outcome, volunteer_extracts(warehouse).read().count()


STEPS: dict[str, Step] = {
    "board_capture_job": _run_boards_step,
    "tracker_capture_job": _run_trackers_step,
    "training_sync_job": _run_trainings_step,
    "shift_landing_job": _run_shifts_step,
    "user_sync_job": _run_users_step,
    "base_capture_job": _run_bases_step,
    "volunteer_export_job": _run_export_step,
}

# Downstream jobs whose output becomes stale when the given job is rerun.
DEPENDENTS = {
    "shift_landing_job": ["volunteer_export_job"],
    "user_sync_job": ["volunteer_export_job"],
}

# Consecutive jobs in the same stage neither read nor write each other's tables. Any other job runs alone.
STAGE_BY_JOB = {
    "board_capture_job": "landings",
    "tracker_capture_job": "landings",
    "training_sync_job": "landings",
    "shift_landing_job": "landings",
    "user_sync_job": "landings",
    "base_capture_job": "readers of the accounts",
    "volunteer_export_job": "readers of the accounts",
}


def ledger_table(warehouse: Warehouse) -> Table:
    """Return the run ledger, which records the status and total ``failures`` per job and run date.

    A job is ``partial`` if it rejected the deliveries for some scopes (``failed_scopes``), which a retry would not
    fix. It needs a rerun if it ``failed`` to complete some of its work or is ``outdated``. Otherwise it is ``ok``.
    """
    return warehouse.table("daily_runs", LEDGER_SCHEMA, ["run_date", "job"])


def summarize_day(warehouse: Warehouse, run_date: date) -> DataFrame:
    """Return each job's status and counts for ``run_date``."""
    return _entries(warehouse, run_date).drop("run_date", "failures")


def run_day(
    inputs: Inputs,
    warehouse: Warehouse,
    run_date: date = RUN_DATE,
    jobs: Collection[str] | None = None,
    stop_after: str | None = None,
) -> Outcome:
    """Run the unfinished jobs for ``run_date``, or only the given ``jobs`` regardless of their status.

    Jobs in the same stage run concurrently. Each is recorded in the ledger only after writing its data, so a restart
    reruns at most the jobs that were in progress, which is safe because jobs are idempotent. To test a restart,
    ``stop_after`` stops between that job's write and its ledger entry, with earlier jobs done and no later one started.
    """
    if unknown_jobs := set(jobs or ()) - STEPS.keys():
        raise ValueError(f"not daily jobs: {', '.join(sorted(unknown_jobs))}")
    selected_jobs = [job for job in STEPS if jobs is None or job in jobs]
    entries = collect_small(_entries(warehouse, run_date), "daily jobs")
    statuses = {row["job"]: row["status"] for row in entries}
    failures = {row["job"]: row["failures"] for row in entries}
    ledger_lock = Lock()

    def record_status(
        job: str,
        status: str,
        row_count: int | None = None,
        outcome: Outcome | None = None,
    ) -> None:
        statuses[job], failures[job] = status, outcome and outcome.failures
        counts = (row_count, outcome and outcome.rejections, failures[job])
        entry = (run_date, list(STEPS).index(job) + 1, job, status, *counts)
        with ledger_lock:
            ledger_table(warehouse).replace_partitions(
                create_local_df(warehouse.spark, [entry], LEDGER_SCHEMA)
            )

    def should_run(job: str) -> bool:
        if has_run := jobs is None and statuses.get(job) in ("ok", "partial"):
            log.info("%s has already run for %s", job, run_date)
        return not has_run

    def run_job(job: str) -> None:
        result = _try_run_job(job, inputs, warehouse, run_date)
        if job != stop_after:
            record_status(job, *result)

    for _, stage_jobs in groupby(selected_jobs, lambda job: STAGE_BY_JOB.get(job, job)):
        pending_jobs = list(filter(should_run, stage_jobs))
        if should_stop := stop_after in pending_jobs:
            pending_jobs = pending_jobs[: pending_jobs.index(stop_after) + 1]
        for dependent in statuses.keys() & {
            dependent for job in pending_jobs for dependent in DEPENDENTS.get(job, ())
        }:
            record_status(dependent, "outdated")
        run_jobs_concurrently(
            warehouse, *(partial(run_job, job) for job in pending_jobs)
        )
        if should_stop:
            break
    return Outcome(
        "daily_run",
        failures=sum(
            statuses.get(job) != "ok" or bool(failures[job]) for job in selected_jobs
        ),
    )


def daily_run_with_restart(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Simulate a restart: stop the daily run after the claims are written, rerun it, and return its ledger entries."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_day(inputs, warehouse, run_date, stop_after="shift_landing_job")
    run_day(inputs, warehouse, run_date)
    return summarize_day(warehouse, run_date)


def _entries(warehouse: Warehouse, run_date: date) -> DataFrame:
    return ledger_table(warehouse).read().where(col("run_date") == run_date)


def _try_run_job(
    job: str, inputs: Inputs, warehouse: Warehouse, run_date: date
) -> tuple[str, int | None, Outcome | None]:
    try:
        outcome, row_count = STEPS[job](inputs, warehouse, run_date)
    except Exception:
        log.exception("%s failed; going on with the other jobs", job)
        return "failed", None, None
    return (
        "failed" if outcome.errors else "partial" if outcome.rejections else "ok",
        row_count,
        outcome,
    )
