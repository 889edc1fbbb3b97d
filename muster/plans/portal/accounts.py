"""Current portal accounts and per-email account histories derived from snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_set,
    expr,
    flatten,
    lower,
    sort_array,
    struct,
)

from muster.functions.identity import PERSON_KEY, norm_email, phone_suffix
from muster.functions.reading import read_timestamp
from muster.functions.text import trim
from muster.operators.sharing import fence
from muster.operators.small import broadcast_if_small
from muster.operators.snapshots import get_latest_snapshot
from muster.plans.portal.pulls import USERS_FEED

LATEST_ORDER_COLUMNS = ["as_of_date", *USERS_FEED.columns]
"""Sort keys for selecting a person's latest row. Reruns can tie on date and id, so all columns act as tiebreakers."""


def latest(snapshots: DataFrame) -> DataFrame:
    """Return the latest account or claim snapshot for each state."""
    return get_latest_snapshot(snapshots, ["state"])


def people(snapshots: DataFrame) -> DataFrame:
    """Return the distinct person keys (state and normalized email) in account or claim snapshots."""
    return (
        fence(
            snapshots.select("state", norm_email("email").alias("email")),
            passing=["state"],
        )
        .dropna()
        .distinct()
    )


def get_current_accounts(latest_users: DataFrame) -> DataFrame:
    """Deduplicate the latest snapshots to one row per person, taking the minimum of conflicting profile values."""
    profile_columns = {
        "first_name": trim("first_name"),
        "last_name": trim("last_name"),
        "phone_number": phone_suffix("phone_number"),
        "county": "county",
        "zip_code": "zip_code",
        "role": "role",
        "source_code": "source_code",
        "join_date": read_timestamp("join_date"),
        "training": "training",
        "shifted": "shifted",
    }
    return (
        fence(
            latest_users.withColumn("email", norm_email("email")).drop(
                "regional_admin"
            ),
            passing=["state"],
        )
        .dropna(subset="email")
        .groupBy("email", "state")
        .agg(
            *(F.min(column).alias(name) for name, column in profile_columns.items()),
            F.max("id").alias("portal_id"),
            F.max("as_of_date").alias("last_synced_at"),
        )
        .select(*PERSON_KEY, *profile_columns, "portal_id", "last_synced_at")
    )


def build_account_histories(snapshots: DataFrame, email_key: Column) -> DataFrame:
    """Return the ``newest`` row, ``first_seen_date`` and lowercased ``codes`` per state and ``email_key``.

    Accounts rarely change between snapshots, so identical rows are first deduplicated by a cheap hash aggregate.
    Only the few remaining versions are keyed and compared. Both steps use partial aggregation before the
    shuffle, so a hot key, such as a placeholder email shared by a third of all accounts, does not cause skew.
    """
    versions = snapshots.groupBy("state", *USERS_FEED.columns).agg(
        F.min("as_of_date").alias("first_seen_date"),
        F.max("as_of_date").alias("as_of_date"),
    )
    return versions.groupBy(email_key.alias("email_key"), "state").agg(
        F.max(struct(*LATEST_ORDER_COLUMNS)).alias("newest"),
        F.min("first_seen_date").alias("first_seen_date"),
        sort_array(collect_set(lower("source_code"))).alias("codes"),
    )


def merge_histories(histories: DataFrame) -> DataFrame:
    """Merge :func:`build_account_histories` results from several snapshot batches, regardless of overlap or order."""
    return histories.groupBy("email_key", "state").agg(
        F.max("newest").alias("newest"),
        F.min("first_seen_date").alias("first_seen_date"),
        sort_array(array_distinct(flatten(collect_set("codes")))).alias("codes"),
    )


def add_activity_status(histories: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add ``portal_as_of_date`` (the state's latest snapshot date) and ``is_active`` (present in that snapshot)."""
    latest_dates = snapshots.groupBy("state").agg(
        F.max("as_of_date").alias("portal_as_of_date")
    )
    return histories.join(broadcast_if_small(latest_dates), "state").withColumn(
        "is_active", expr("newest.as_of_date = portal_as_of_date")
    )
