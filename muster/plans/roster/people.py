"""The all-time roster. People who disappear from a source system are retained and marked inactive."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    lower,
    row_number,
)

from muster.functions.identity import PERSON_KEY, norm_email, norm_phone
from muster.functions.reading import read_timestamp
from muster.functions.text import tidy
from muster.functions.times import utc_date, utc_hour
from muster.operators.joins import salted_lookup_join, union_by_name
from muster.operators.sharing import fence
from muster.operators.snapshots import top_row_per_key
from muster.plans.portal import accounts, claims
from muster.program import CYCLE_START

# Lists from the previous cycle are uploaded in bulk. They are detected by this source code, or by a state
# reaching the registration threshold within one clock hour.
BULK_UPLOAD_SOURCE_CODE = "previous_years"
BULK_UPLOAD_HOURLY_THRESHOLD = 100

# The roster's source systems in precedence order, most detailed first.
SOURCE_PRECEDENCE = ["portal", "self_add", "board"]

SELF_ADD_COLUMNS = [
    "email_raw",
    "first_name",
    "last_name",
    "phone",
    "county",
    "zip_code",
]
ROSTER_COLUMNS = [
    *PERSON_KEY,
    *SELF_ADD_COLUMNS,
    "role",
    "source_code",
    "source_codes_ever",
    "training",
    "joined_at",
    "joined_this_cycle",
    "is_bulk_upload",
    "portal_id",
    "portal_shifted_flag",
    *claims.SHIFT_TOTAL_COLUMNS,
    "in_portal",
    "source_system",
    "is_active",
    "first_seen_date",
    "last_seen_date",
    "portal_as_of_date",
]


def profiles(histories: DataFrame) -> DataFrame:
    """Convert account histories with activity status to cleaned roster rows, dropping those without an email."""
    return histories.dropna(subset="email_key").select(
        "state",
        col("email_key").alias("email"),
        col("newest.email").alias("email_raw"),
        *(tidy(f"newest.{name}").alias(name) for name in ("first_name", "last_name")),
        norm_phone("newest.phone_number").alias("phone"),
        *(
            tidy(f"newest.{name}").alias(name)
            for name in ("county", "zip_code", "role", "source_code")
        ),
        array_remove("codes", "").alias("source_codes_ever"),
        tidy("newest.training").alias("training"),
        read_timestamp("newest.join_date").alias("joined_at"),
        col("newest.id").alias("portal_id"),
        tidy("newest.shifted").alias("portal_shifted_flag"),
        "is_active",
        "first_seen_date",
        col("newest.as_of_date").alias("last_seen_date"),
        "portal_as_of_date",
    )


def portal_profiles(user_snapshots: DataFrame, index: DataFrame) -> DataFrame:
    """Build :func:`profiles` for everyone in any account snapshot. ``index`` must have the same states and dates."""
    histories = fence(
        accounts.build_account_histories(user_snapshots, norm_email("email")),
        passing=["state"],
    )
    return profiles(accounts.add_activity_status(histories, index))


def count_hourly_registrations(
    portal_df: DataFrame, bulk_threshold: int = BULK_UPLOAD_HOURLY_THRESHOLD
) -> DataFrame:
    """Count registrations in :func:`portal_profiles` per state and UTC hour."""
    hourly_counts = portal_df.groupBy(
        "state", utc_hour("joined_at").alias("join_hour")
    ).agg(
        count("*").alias("people"),
        (count("*") >= bulk_threshold).alias("is_bulk_hour"),
        count_if(lower("source_code") == BULK_UPLOAD_SOURCE_CODE).alias(
            "previous_years_people"
        ),
        count_if("is_active").alias("still_active"),
        F.min("joined_at").alias("first_joined_at"),
        F.max("joined_at").alias("last_joined_at"),
    )
    return hourly_counts.dropna(subset="first_joined_at")


def flag_bulk_uploads(
    portal_df: DataFrame, bulk_threshold: int = BULK_UPLOAD_HOURLY_THRESHOLD
) -> DataFrame:
    """Add ``is_bulk_upload`` to :func:`portal_profiles` so recruitment metrics can exclude imported lists."""
    bulk_hours = (
        count_hourly_registrations(portal_df, bulk_threshold)
        .where("is_bulk_hour")
        .select("state", "join_hour", "is_bulk_hour")
    )
    is_bulk = isnotnull("is_bulk_hour") | lower("source_code").eqNullSafe(
        BULK_UPLOAD_SOURCE_CODE
    )
    insert_index = portal_df.columns.index("joined_at") + 1
    with_join_hour = portal_df.withColumn("join_hour", utc_hour("joined_at"))
    return salted_lookup_join(
        with_join_hour, bulk_hours, ["state", "join_hour"], spread_by="email"
    ).select(
        *portal_df.columns[:insert_index],
        is_bulk.alias("is_bulk_upload"),
        *portal_df.columns[insert_index:],
    )


def base_people(volunteer_records: DataFrame) -> DataFrame:
    """Return the latest volunteer record for each person across all bases in their state."""
    latest_records = top_row_per_key(
        volunteer_records.dropna(subset="email"),
        PERSON_KEY,
        ["created_at", "record_id", "base_id"],
    )
    return latest_records.select(
        *PERSON_KEY,
        *SELF_ADD_COLUMNS,
        col("created_at").alias("joined_at"),
        utc_date("created_at").alias("first_seen_date"),
        utc_date("synced_at").alias("last_seen_date"),
    )


def exclude_known_people(candidates: DataFrame, *other_sources: DataFrame) -> DataFrame:
    """Anti-join ``candidates`` (one row per person) against ``other_sources`` on state and normalized email."""
    known_people = accounts.people(
        union_by_name(*(df.select(PERSON_KEY) for df in other_sources))
    )
    return candidates.join(known_people, PERSON_KEY, "left_anti")


def deduplicate_by_source_precedence(
    portal_df: DataFrame, base_df: DataFrame, board_df: DataFrame
) -> DataFrame:
    """Return one row per person, from the highest-precedence ``source_system`` that contains them.

    Each source contributes at most one row per person. Ranking these rows avoids an anti-join per pair of
    sources, each of which would rescan all account snapshots.
    """
    candidates = union_by_name(
        *(
            df.withColumn("source_system", lit(name))
            for name, df in zip(SOURCE_PRECEDENCE, (portal_df, base_df, board_df))
        )
    )
    precedence = array_position(lit(SOURCE_PRECEDENCE), col("source_system"))
    precedence_window = Window.partitionBy("email", "state").orderBy(precedence)
    return candidates.withColumn("choice", row_number().over(precedence_window)).where(
        "choice = 1"
    )


def build_merged_roster(
    portal_df: DataFrame,
    base_df: DataFrame,
    board_df: DataFrame,
    latest_claims: DataFrame,
    run_date: date,
) -> DataFrame:
    """Build the roster from :func:`deduplicate_by_source_precedence`, adding each person's current shift totals."""
    people = (
        deduplicate_by_source_precedence(portal_df, base_df, board_df)
        .fillna({"is_active": True, "is_bulk_upload": False})
        .withColumns(
            {
                "email_raw": expr("if(source_system = 'board', email, email_raw)"),
                "source_codes_ever": coalesce("source_codes_ever", array()),
                "joined_this_cycle": coalesce(
                    utc_date("joined_at") >= CYCLE_START, lit(False)
                ),
                "in_portal": col("source_system") == "portal",
            }
        )
    )
    shift_totals = claims.compute_shift_totals(
        latest_claims, norm_email("email").alias("email"), run_date
    )
    return claims.add_shift_totals(people, shift_totals).select(ROSTER_COLUMNS)
