"""Tests for concurrent landing jobs and their single shared view refresh."""

from dataclasses import replace
from functools import partial
from threading import Barrier

import pytest

from muster.jobs import delivery, publish
from muster.jobs.landed import with_landed_tables
from muster.jobs.portal_landing import land_shifts, sync_users
from muster.plans.portal import claims
from muster.plans.portal.pulls import CLAIMS_FEED, USERS_FEED
from muster.sources.inputs import Inputs
from tests.builders import at, make_pull_page, rows, write_table

VIEWS = ["users_current", "shift_signups"]


@pytest.fixture
def pulls(spark, tmp_path, given, warehouse) -> Inputs:
    """Publish one warehouse view per portal feed and return a delivery containing both feeds."""
    publish.publish(with_landed_tables(given(), warehouse), names=VIEWS)
    pages = [
        make_pull_page(at(20), f"email\n{feed.name}", feed=feed.name)
        for feed in (USERS_FEED, CLAIMS_FEED)
    ]
    write_table(tmp_path / "delivery" / "portal_pulls.parquet", "portal_pulls", pages)
    return Inputs(spark, str(tmp_path / "delivery"))


def test_delivery_lands_sources_concurrently_and_refreshes_views_once(
    spark, pulls, warehouse, monkeypatch
):
    barrier = Barrier(2, timeout=20)
    refreshes = []
    replace_views = publish._replace_views

    def land_after_barrier(land, *args):
        barrier.wait()
        return land(*args)

    for name in (USERS_FEED.name, CLAIMS_FEED.name):
        source = delivery.CAPTURE_SOURCES[name]
        monkeypatch.setitem(
            delivery.CAPTURE_SOURCES,
            name,
            replace(source, land=partial(land_after_barrier, source.land)),
        )
    monkeypatch.setattr(
        publish, "_replace_views", lambda *args: refreshes.append(replace_views(*args))
    )

    outcome, summary_df = delivery.land_delivery(pulls, warehouse)
    assert (
        not outcome.failed
        and rows(summary_df, "action", "row_count") == [("landed", 1)] * 2
    )
    assert [rows(spark.table(view), "email") for view in VIEWS] == [
        [USERS_FEED.name],
        [CLAIMS_FEED.name],
    ]
    assert len(refreshes) == 1


def test_landing_is_isolated_from_other_job_and_view_failures(
    spark, pulls, warehouse, monkeypatch
):
    def crash(*_) -> None:
        raise RuntimeError("lost the cluster")

    def run_job(job) -> None:
        error_counts[job] = job(pulls, warehouse).errors

    error_counts = {}
    monkeypatch.setattr(claims, "signups", crash)
    with pytest.raises(RuntimeError, match="lost the cluster"):
        publish.run_jobs_concurrently(
            warehouse,
            crash,
            partial(run_job, sync_users),
            partial(run_job, land_shifts),
        )
    assert error_counts == {sync_users: 0, land_shifts: 1}
    assert rows(spark.table("users_current"), "email") == [USERS_FEED.name]
