"""Build the export roster and route its rows to export targets.

Partners keep their own notes beside these rows, so row positions must be stable. Rows are never removed and
are sorted in registration order, so new users are appended. Source values are exported without cleaning.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_min,
    asc,
    asc_nulls_last,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    lit,
    lower,
    transform,
    when,
)

from muster.functions.reading import read_timestamp
from muster.functions.times import utc_date
from muster.operators.numbering import number_rows
from muster.operators.sharing import fence
from muster.operators.small import broadcast_if_small
from muster.plans.portal import accounts, claims

TARGET_KEY_COLUMNS = ["target_type", "target_key"]

# Export columns mapped to their display headers.
EXPORT_HEADERS = {
    "id": "Portal ID",
    "first_name": "First Name",
    "last_name": "Last Name",
    "email": "Email",
    "phone_number": "Phone",
    "county": "County",
    "zip_code": "Zip",
    "state": "State",
    "join_date": "Join Date",
    "source_code": "Source Code",
    "role": "Role",
    "training": "Training",
    "shift_count": "Shifts Claimed",
    "upcoming_shift_count": "Upcoming Shifts",
    "first_shift_date": "First Shift",
    "latest_shift_date": "Latest Shift",
    "active": "Active",
    "last_seen": "Last Seen",
}


def get_export_sort_order() -> list[Column]:
    """Return the sort keys for export rows."""
    return [asc_nulls_last("id"), asc("state"), asc("email_key")]


def build_roster_rows(
    users: DataFrame, latest_claims: DataFrame, run_date: date
) -> DataFrame:
    """Return one row per state and ``email_key`` (lowercased email) found in any portal snapshot."""
    histories = fence(
        accounts.build_account_histories(users, lower("email")), passing=["state"]
    ).where("email_key <> ''")
    people = (
        accounts.add_activity_status(histories, users)
        .select(
            "state",
            "email_key",
            "newest.*",
            "is_active",
            col("codes").alias("codes_ever"),
        )
        .withColumns(
            {
                "join_date": utc_date(read_timestamp("join_date")),
                "active": expr("if(is_active, 'Y', 'N')"),
                "last_seen": col("as_of_date"),
            }
        )
    )
    totals = claims.compute_shift_totals(
        latest_claims, lower("email").alias("email_key"), run_date
    )
    return claims.add_shift_totals(people, totals).select(
        *EXPORT_HEADERS, "codes_ever", "email_key"
    )


def add_row_numbers(roster_rows: DataFrame) -> DataFrame:
    """Number the rows from :func:`build_roster_rows` in export order across all states."""
    return number_rows(roster_rows, get_export_sort_order()).drop("email_key")


def routed(roster_rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each row from :func:`build_roster_rows` once per matching target.

    State targets match on state. Partner targets match on any source code a person has ever had, so
    signing up again under another code does not remove a row and misalign the partner's notes.
    """

    def build_routing_keys(prefix: str, values: Column) -> Column:
        return transform(values, lambda value: concat(lit(f"{prefix}:"), value))

    target_codes = array_distinct(transform(array_compact("source_codes"), lower))
    accepted_keys = when(
        col("target_type") == "state", build_routing_keys("state", array("target_key"))
    ).otherwise(build_routing_keys("code", target_codes))
    routes = targets.select(
        *TARGET_KEY_COLUMNS, accepted_keys.alias("accepted")
    ).withColumn("address", explode("accepted"))
    row_keys = concat(
        build_routing_keys("state", array("state")),
        build_routing_keys("code", col("codes_ever")),
    )
    return (
        roster_rows.withColumn("own", row_keys)
        .withColumn("address", explode_outer("own"))
        .join(broadcast_if_small(routes), "address")
        # Keep only the smallest matching routing key to deduplicate without a shuffle.
        .where(col("address") == array_min(array_intersect("own", "accepted")))
        .select(*TARGET_KEY_COLUMNS, *EXPORT_HEADERS, "email_key")
    )
