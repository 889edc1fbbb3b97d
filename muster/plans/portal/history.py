"""Derive change history from full daily snapshots, since the portal itself keeps no history.

Comparisons use each state's own previous snapshot, so a missing pull for a state is never mistaken for
all of its users leaving. Per-person windows and arrays are computed only after deduplicating to one row
per day, which bounds their size by the number of snapshots.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from muster.functions.identity import PERSON_KEY, norm_email, norm_phone
from muster.functions.text import tidy
from muster.operators.joins import union_by_name
from muster.operators.sharing import fence
from muster.operators.small import (
    broadcast_if_small,
    materialize_if_small,
    filter_by_keys,
)
from muster.operators.snapshots import (
    build_snapshot_calendar,
    top_row_per_key,
    volume_status,
)
from muster.plans.portal.pulls import USERS_FEED

STATE_DAY_KEYS = ["state", "as_of_date"]


def compute_daily_churn(users: DataFrame) -> DataFrame:
    """Count present, new, returning and departed people per state and snapshot, with a cumulative distinct total."""
    days_present = (
        users.groupBy(norm_email("email").alias("email"), "state")
        .agg(sort_array(collect_set("as_of_date")).alias("days"))
        .transform(fence)
        .dropna(subset="email")
    )
    presence_counts = (
        days_present.select(
            "state", "days", posexplode("days").alias("position", "as_of_date")
        )
        .groupBy(*STATE_DAY_KEYS, expr("get(days, position - 1)").alias("last_present"))
        .agg(count("*").alias("people"))
    )
    daily_counts = (
        build_snapshot_calendar(users, ["state"])
        .join(presence_counts, STATE_DAY_KEYS, "left")
        .fillna(0, "people")
        .groupBy(*STATE_DAY_KEYS, "previous_date")
        .agg(
            F.sum("people").alias("people"),
            F.sum(expr("if(last_present IS NULL, people, 0)")).alias("new_people"),
            F.sum(expr("if(last_present < previous_date, people, 0)")).alias(
                "returned"
            ),
        )
    )
    state_window = Window.partitionBy("state").orderBy("as_of_date")
    retained = expr("people - new_people - returned")
    return daily_counts.withColumns(
        {
            "departed": lag("people", 1, 0).over(state_window) - retained,
            "all_time": F.sum("new_people").over(state_window),
        }
    )


def build_attribute_history(users: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per person and contiguous period of unchanged attributes.

    ``valid_to`` is exclusive.
    """
    tracked_columns = {
        name: tidy(name) for name in ("source_code", "role", "county", "training")
    }
    tracked_columns["phone"] = norm_phone("phone_number")

    keyed_users = fence(users.withColumn("person_email", norm_email("email"))).dropna(
        subset="person_email"
    )
    daily = (
        top_row_per_key(
            keyed_users, [*STATE_DAY_KEYS, "person_email"], USERS_FEED.columns
        )
        .withColumns({**tracked_columns, "email": col("person_email")})
        .select(*STATE_DAY_KEYS, "email", struct(*tracked_columns).alias("attributes"))
        .join(
            broadcast_if_small(build_snapshot_calendar(users, ["state"])),
            STATE_DAY_KEYS,
        )
    )
    person_window = Window.partitionBy("email", "state").orderBy("day_no")

    def matches_adjacent(offset: int):
        adjacent_row = lag(struct("attributes", "day_no"), -offset).over(person_window)
        return adjacent_row.eqNullSafe(
            struct("attributes", (col("day_no") + offset).alias("day_no"))
        )

    boundaries = daily.withColumns(
        {"opens": ~matches_adjacent(-1), "closes": ~matches_adjacent(1)}
    ).where("opens OR closes")
    valid_to = when(col("closes"), col("next_date")).otherwise(
        lead("next_date").over(person_window)
    )
    return (
        boundaries.withColumn("valid_to", valid_to)
        .where("opens")
        .select(
            *PERSON_KEY,
            row_number().over(person_window).alias("version"),
            "attributes.*",
            col("as_of_date").alias("valid_from"),
            "valid_to",
            isnull("valid_to").alias("is_current"),
        )
    )


def compute_claim_lifetimes(claims: DataFrame) -> DataFrame:
    """Return each claim's first and last seen dates and outcome (held, expired or cancelled), per person and shift."""
    lifetimes = (
        claims.dropna(subset="shift_id")
        .join(
            broadcast_if_small(build_snapshot_calendar(claims, ["state"])),
            STATE_DAY_KEYS,
        )
        .groupBy("shift_id", norm_email("email").alias("email"), "state")
        .agg(
            F.min("as_of_date").alias("first_seen"),
            F.max(struct("as_of_date", "date", "next_date")).alias("last"),
            collect_set("day_no").alias("days"),
        )
        .transform(fence)
        .dropna(subset="email")
    )
    removed_on = col("last.next_date")
    shift_date = col("last.date")
    return lifetimes.select(
        *PERSON_KEY,
        "shift_id",
        shift_date.alias("shift_date"),
        "first_seen",
        col("last.as_of_date").alias("last_seen"),
        size("days").cast("bigint").alias("snapshots"),
        removed_on.alias("gone_on"),
        when(removed_on.isNull(), "held")
        .when(removed_on > shift_date, "expired")
        .otherwise("cancelled")
        .alias("outcome"),
        (array_max("days") - array_min("days") >= size("days")).alias("had_gap"),
    )


def diff_last_two_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the rows whose occurrence count differs between each state's last two snapshots."""
    value_columns = [name for name in snapshots.columns if name not in STATE_DAY_KEYS]
    date_pairs = materialize_if_small(
        build_snapshot_calendar(snapshots, ["state"])
        .where("next_date IS NULL AND previous_date IS NOT NULL")
        .selectExpr("state", "previous_date AS old_date", "as_of_date AS new_date")
    )
    snapshot_keys = date_pairs.select(
        "state", explode(array("old_date", "new_date")).alias("as_of_date")
    )
    change_type = (
        when(col("old_copies") == 0, "added")
        .when(col("new_copies") == 0, "removed")
        .otherwise("copies")
    )
    return (
        filter_by_keys(snapshots, snapshot_keys, prune_on="as_of_date")
        .join(broadcast_if_small(date_pairs), "state")
        .groupBy("state", "old_date", "new_date", *value_columns)
        .agg(
            count_if(expr("as_of_date = old_date")).alias("old_copies"),
            count_if(expr("as_of_date = new_date")).alias("new_copies"),
        )
        .where("old_copies <> new_copies")
        .select(
            "state",
            "old_date",
            "new_date",
            change_type.alias("change"),
            "old_copies",
            "new_copies",
            *value_columns,
        )
    )


def detect_snapshot_regressions(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Check each named snapshot table for missing or duplicated rows, per state and date."""

    def count_rows(source: str, df: DataFrame) -> DataFrame:
        occurrences = df.groupBy(df.columns).agg(count("*").alias("copies"))
        return occurrences.groupBy(lit(source).alias("source"), *STATE_DAY_KEYS).agg(
            F.sum("copies").alias("row_count"), count("*").alias("distinct_rows")
        )

    counts = materialize_if_small(
        union_by_name(*(count_rows(source, df) for source, df in sources.items()))
    )
    table_dates = collect_set("as_of_date").over(Window.partitionBy("source"))
    expected_snapshots = (
        counts.select("source", "state", sort_array(table_dates).alias("dates"))
        .distinct()
        .select("source", "state", explode("dates").alias("as_of_date"))
    )
    state_window = Window.partitionBy("source", "state").orderBy("as_of_date")
    return (
        expected_snapshots.join(counts, ["source", *STATE_DAY_KEYS], "left")
        .fillna(0, ["row_count", "distinct_rows"])
        .withColumn("prior_date", lag("as_of_date").over(state_window))
        .withColumn("prior_rows", lag("row_count", 1, 0).over(state_window))
        .withColumn("status", volume_status(col("row_count"), col("prior_rows")))
    )
