"""Export audits: row position stability and the impact of migrating to the cleaned roster."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    lower,
    sequence,
    when,
)

from muster.functions.times import utc_date
from muster.operators.comparison import count_differences
from muster.operators.numbering import number_rows
from muster.operators.small import broadcast_if_small, materialize_if_small
from muster.operators.snapshots import build_snapshot_calendar

COMPARED_COLUMNS = [
    "id",
    "email",
    "first_name",
    "last_name",
    "phone_number",
    "county",
    "zip_code",
    "join_date",
    "source_code",
    "role",
    "training",
    "shift_count",
    "upcoming_shift_count",
    "active",
]


def compute_row_stability(users: DataFrame) -> DataFrame:
    """Rebuild each state's sheet as of every snapshot, and count the rows that each refresh moved."""
    calendar = materialize_if_small(
        build_snapshot_calendar(users, ["state"]).withColumn(
            "last_day_no", F.max("day_no").over(Window.partitionBy("state"))
        )
    )
    person_window = Window.partitionBy("email_key", "state").orderBy("day_no")
    last_valid_day = coalesce(lead("day_no").over(person_window) - 1, "last_day_no")
    daily_sheets = (
        users.where("email <> ''")
        .groupBy(lower("email").alias("email_key"), "state", "as_of_date")
        .agg(F.max("id").alias("id"))
        .join(broadcast_if_small(calendar), ["state", "as_of_date"])
        .withColumn("stands_until", last_valid_day)
        .select(
            "state",
            "email_key",
            "id",
            explode(sequence("day_no", "stands_until")).alias("day_no"),
        )
    )
    numbered = number_rows(
        daily_sheets, [asc_nulls_last("id"), "email_key"], within=["state", "day_no"]
    )
    moved_from = when(expr("row_before <> row_no"), col("row_before"))
    refresh_stats = (
        numbered.withColumn("row_before", lag("row_no").over(person_window))
        .groupBy("state", "day_no")
        .agg(
            count("row_before").alias("rows_before"),
            count("*").alias("rows_now"),
            count(moved_from).alias("moved_rows"),
            F.min(moved_from).alias("first_moved_row"),
        )
    )
    return (
        calendar.where("day_no > 1")
        .join(refresh_stats, ["state", "day_no"], "left")
        .fillna(0, ["rows_before", "rows_now", "moved_rows"])
        .selectExpr(
            "state",
            "as_of_date",
            *refresh_stats.columns[2:],
            "moved_rows = 0 AS is_append_only"
        )
    )


def compute_migration_diff(
    exported_roster: DataFrame, cleaned_roster: DataFrame
) -> DataFrame:
    """Count the rows and values per state that would change if exports used the cleaned roster."""
    aligned_roster = cleaned_roster.withColumns(
        {
            "email_key": col("email"),
            "id": col("portal_id"),
            "phone_number": col("phone"),
            "join_date": utc_date("joined_at"),
            "active": expr("if(is_active, 'Y', 'N')"),
        }
    )
    return count_differences(
        exported_roster,
        aligned_roster,
        ["email_key", "state"],
        COMPARED_COLUMNS,
        per=["state"],
    )
