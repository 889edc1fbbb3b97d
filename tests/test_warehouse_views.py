"""Tests that views can be served from the warehouse alone after the daily run."""

import pytest

from muster.jobs.daily import STEPS, run_day
from muster.jobs.landed import with_landed_tables
from muster.plans.catalog import QUERIES
from muster.sources.inputs import Inputs
from muster.sources.raw_files import RAW_READERS
from muster.sources.storage import Warehouse
from tests.builders import rows


@pytest.fixture(scope="module")
def landed(spark, sample_dir) -> Inputs:
    """Return inputs backed by the captures landed in the warehouse, with the raw tables emptied."""
    inputs = Inputs(spark, sample_dir)
    warehouse = Warehouse.scratch(spark)
    run_day(
        inputs,
        warehouse,
        jobs=[job for job in STEPS if "capture" in job or "training" in job],
    )
    return with_landed_tables(
        inputs.with_frames(
            **{name: getattr(inputs, name).limit(0) for name in RAW_READERS}
        ),
        warehouse,
    )


@pytest.mark.parametrize(
    "name",
    [
        "volunteer_activity",
        "board_current",
        "board_coverage",
        "board_structure_drift",
        "tracker_cells_parsed",
        "training_signups_current",
    ],
)
def test_query_results_match_between_landed_and_raw_tables(
    spark, sample_dir, landed, name
):
    assert rows(QUERIES[name](spark, landed)) == rows(QUERIES[name](spark, sample_dir))


def test_tracker_sync_health_matches_between_landed_and_raw_tables(
    spark, sample_dir, landed
):
    landed_df, raw_df = (
        QUERIES["sync_health"](spark, source) for source in (landed, sample_dir)
    )
    assert rows(landed_df.where("source = 'tracker'")) == rows(
        raw_df.where("source = 'tracker'")
    )
