"""Maintain a compact email sketch per state and day, which can be merged to estimate distinct people at coarser grains."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from muster.plans.portal import estimates
from muster.sources.inputs import Inputs
from muster.sources.storage import Table, Warehouse


def sketch_table(warehouse: Warehouse) -> Table:
    """Return the table that stores one sketch per state and day."""
    return warehouse.table("people_sketches", estimates.SKETCH_SCHEMA, ["as_of_date"])


def update_reach(
    inputs: Inputs, warehouse: Warehouse, since: date | None = None
) -> DataFrame:
    """Rebuild the sketches for all dates, or from ``since`` onward, and return estimates over all stored sketches."""
    users = inputs.user_snapshots
    table = sketch_table(warehouse)
    if since is not None:
        users = users.where(col("as_of_date") >= since)
    table.replace_partitions(estimates.build_email_sketches(users))
    return estimates.estimate_distinct_people(table.read())


def approx_people_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct people per state and day, per state, per day and overall."""
    return update_reach(Inputs(spark, data_dir), Warehouse.scratch(spark))
