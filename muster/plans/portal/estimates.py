"""Approximate metrics from fixed-size sketches, for dashboards that must not rescan the snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    datediff,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from muster.functions.identity import norm_email
from muster.functions.reading import read_plain_timestamp
from muster.functions.times import utc_date
from muster.operators.sharing import fence
from muster.plans.portal.pull_reports import NATIONWIDE

SKETCH_SCHEMA = "as_of_date date, state string, sketch binary"

# 2**14 registers: at most 16 KB per sketch, for a standard error of 0.8 percent.
SKETCH_PRECISION = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def build_email_sketches(users: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of normalized emails for each state and day."""
    sketch = hll_sketch_agg(norm_email("email"), SKETCH_PRECISION)
    return users.groupBy("as_of_date", "state").agg(sketch.alias("sketch"))


def estimate_distinct_people(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct people per state and day, per state, per day and overall."""
    level = lit(["state_day", "state", "day", "all"])[grouping_id().cast("int")]
    return (
        sketches.cube("state", "as_of_date")
        .agg(
            level.alias("level"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("people"),
        )
        .where("people > 0")
        .select("level", "state", "as_of_date", "people")
    )


def compute_lead_time_percentiles(latest_claims: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of days from claim to shift, per state and nationwide."""
    lead_days = datediff("date", utc_date(read_plain_timestamp("inserted_at")))
    lead_times = fence(
        latest_claims.distinct().select("state", lead_days.alias("lead"))
    ).dropna(subset="lead")
    return (
        lead_times.rollup("state")
        .agg(
            count("*").alias("claims"),
            percentile_approx("lead", [0.1, 0.5, 0.9], PERCENTILE_ACCURACY).alias(
                "days"
            ),
        )
        .fillna(NATIONWIDE, "state")
        .selectExpr(
            "state", "claims", "days[0] AS p10", "days[1] AS p50", "days[2] AS p90"
        )
    )
