"""Incrementally update the all-time portal roster as snapshots arrive, without rereading earlier snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from muster.functions.identity import PERSON_KEY, norm_email
from muster.operators.small import create_local_df
from muster.plans.portal import accounts
from muster.plans.roster.people import profiles
from muster.sources.inputs import SCHEMAS, Inputs
from muster.sources.merge_log import MergeLog
from muster.sources.storage import Warehouse
from muster.streaming.feeding import StreamOptions, feed

LIVE_ROSTER_COLUMNS = [
    *PERSON_KEY,
    "portal_id",
    "first_name",
    "last_name",
    "source_code",
    "phone",
    "first_seen_date",
    "last_seen_date",
    "source_codes_ever",
    "is_active",
]


def get_history_table(warehouse: Warehouse) -> MergeLog:
    """Return the account history table, with one row per person.

    Rows without an email share one history per state, since they also determine that state's latest snapshot date.
    """
    schema = _build_histories(
        create_local_df(warehouse.spark, [], SCHEMAS["user_snapshots"])
    ).schema
    return MergeLog(
        warehouse, "live/account_histories", schema, accounts.merge_histories
    )


def start_roster(
    inputs: Inputs, warehouse: Warehouse, pace: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Start a stream that merges each batch of snapshots into the account histories."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        get_history_table(warehouse).add(_build_histories(batch_df), batch_id)

    return feed(
        inputs.stream("user_snapshots", pace.files_per_batch),
        upsert_batch,
        warehouse,
        "account_histories",
        pace,
    )


def live_roster(warehouse: Warehouse) -> DataFrame:
    """Read the stored roster. Activity is derived at read time, since a removed account produces no row to merge."""
    histories = get_history_table(warehouse).read()
    last_seen_dates = histories.select("state", "newest.as_of_date")
    return profiles(accounts.add_activity_status(histories, last_seen_dates)).select(
        LIVE_ROSTER_COLUMNS
    )


def stream_roster_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all account snapshots into an empty roster, and return it."""
    warehouse = Warehouse.scratch(spark)
    start_roster(Inputs(spark, data_dir), warehouse).awaitTermination()
    return live_roster(warehouse)


def _build_histories(snapshots: DataFrame) -> DataFrame:
    return accounts.build_account_histories(snapshots, norm_email("email"))
