"""Current shift claims and per-volunteer aggregates.

Inputs are the latest snapshots. Reruns can load a snapshot twice, so exact duplicate rows are dropped.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from muster.functions.identity import norm_email, norm_phone
from muster.functions.reading import read_plain_timestamp
from muster.functions.text import tidy

SHIFT_COUNT_COLUMNS = ["shift_count", "upcoming_shift_count"]
SHIFT_TOTAL_COLUMNS = [*SHIFT_COUNT_COLUMNS, "first_shift_date", "latest_shift_date"]


def signups(latest_claims: DataFrame, run_date: date) -> DataFrame:
    """Return one cleaned row per claim. Claims without an email are kept because they still fill a shift."""
    return latest_claims.distinct().select(
        "state",
        norm_email("email").alias("email"),
        col("email").alias("email_raw"),
        tidy("first_name").alias("first_name"),
        tidy("last_name").alias("last_name"),
        norm_phone("phone_number").alias("phone"),
        tidy("county").alias("county"),
        tidy("role").alias("role"),
        tidy("source").alias("source_code"),
        "shift_id",
        read_plain_timestamp("inserted_at").alias("claimed_at"),
        col("date").alias("shift_date"),
        "start_time",
        "end_time",
        "timezone",
        tidy("locations").alias("location"),
        _is_upcoming(run_date).alias("is_upcoming"),
        col("as_of_date").alias("portal_as_of_date"),
    )


def aggregate_volunteers_by_raw_email(
    latest_claims: DataFrame, run_date: date
) -> DataFrame:
    """Aggregate claims by state and raw email, because destinations match keys exactly.

    Conflicting values in a volunteer's contact columns are resolved by taking the minimum.
    """
    contact_columns = [
        "first_name",
        "last_name",
        "phone_number",
        "county",
        "role",
        "source",
    ]
    aggregations = _build_shift_aggregations(run_date)
    return (
        latest_claims.where("email <> ''")
        .distinct()
        .groupBy("email", "state")
        .agg(
            *(F.min(name).alias(name) for name in contact_columns),
            *(expr.alias(name) for name, expr in aggregations.items()),
            F.max("as_of_date").alias("last_synced_at"),
        )
        .select("state", "email", *contact_columns, *aggregations, "last_synced_at")
    )


def compute_shift_totals(
    latest_claims: DataFrame, email_key: Column, run_date: date
) -> DataFrame:
    """Compute :data:`SHIFT_TOTAL_COLUMNS`, grouped by state and the aliased expression ``email_key``."""
    aggregations = (
        expr.alias(name) for name, expr in _build_shift_aggregations(run_date).items()
    )
    return latest_claims.distinct().groupBy(email_key, "state").agg(*aggregations)


def add_shift_totals(people: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join the output of :func:`compute_shift_totals`, defaulting counts to zero for people without claims."""
    join_keys = [name for name in totals.columns if name not in SHIFT_TOTAL_COLUMNS]
    return people.join(totals, join_keys, "left").fillna(0, SHIFT_COUNT_COLUMNS)


def _is_upcoming(run_date: date) -> Column:
    return coalesce(col("date") >= run_date, lit(False))


def _build_shift_aggregations(run_date: date) -> dict[str, Column]:
    return {
        "shift_count": count("*"),
        "first_shift_date": F.min("date"),
        "latest_shift_date": F.max("date"),
        "upcoming_shift_count": count_if(_is_upcoming(run_date)),
    }
