"""Tests for job concurrency within the stages of the daily run."""

from functools import partial
from threading import Barrier

from muster.jobs import daily
from muster.jobs.report import Outcome
from tests.builders import make_date, rows


def test_landing_jobs_run_concurrently_before_downstream_jobs(
    given, warehouse, monkeypatch
):
    jobs, finished_jobs = list(daily.STEPS), []
    landing_barrier = Barrier(5, timeout=20)
    downstream_barrier = Barrier(2, timeout=20)

    def fake_step(job: str, *_) -> tuple[Outcome, int]:
        finished_count_at_start = len(finished_jobs)
        (landing_barrier if job in jobs[:5] else downstream_barrier).wait()
        finished_jobs.append(job)
        return Outcome(job), finished_count_at_start

    monkeypatch.setattr(daily, "STEPS", {job: partial(fake_step, job) for job in jobs})
    assert not daily.run_day(given(), warehouse).failed
    assert rows(
        daily.summarize_day(warehouse, make_date(20)), "step_no", "row_count"
    ) == [*enumerate([0] * 5 + [5] * 2, 1)]


def test_mid_stage_stop_finishes_earlier_jobs_and_skips_later_jobs(
    given, warehouse, monkeypatch
):
    jobs = list(daily.STEPS)
    started_jobs = []
    inputs = given()

    def fake_step(job: str, *_) -> tuple[Outcome, int]:
        started_jobs.append(job)
        return Outcome(job), 0

    monkeypatch.setattr(daily, "STEPS", {job: partial(fake_step, job) for job in jobs})
    assert daily.run_day(inputs, warehouse, stop_after=jobs[3]).failed
    assert sorted(started_jobs) == sorted(jobs[:4]) and rows(
        daily.summarize_day(warehouse, make_date(20)), "step_no"
    ) == [1, 2, 3]
    assert not daily.run_day(inputs, warehouse).failed
    assert sorted(started_jobs[4:]) == sorted(jobs[3:])
