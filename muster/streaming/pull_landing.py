"""Ingest account pages as they arrive, with the same result as a single batch load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType, TimestampType

from muster.functions.times import utc_date
from muster.operators.small import collect_in_batches, create_local_df, filter_by_keys
from muster.plans.portal import pulls
from muster.plans.portal.pulls import USERS_FEED
from muster.sources.inputs import SCHEMAS, Inputs
from muster.sources.storage import SnapshotTable, Table, Warehouse
from muster.streaming.feeding import StreamOptions, feed


def get_page_table(warehouse: Warehouse) -> Table:
    """Return the table of all account pages received. A replayed batch overwrites its own partitions."""
    schema = f"{SCHEMAS['portal_pulls']}, as_of_date date, batch_id bigint"
    return warehouse.table(
        "live/user_pages", schema, ["as_of_date", "batch_id"], rebalance=False
    )


def get_snapshot_table(warehouse: Warehouse) -> SnapshotTable:
    """Return the account snapshot table. Each row has the ``pulled_at`` of the currently selected pull."""
    as_of_date, state, *account_fields = StructType.fromDDL(SCHEMAS["user_snapshots"])
    schema = StructType(
        [as_of_date, state, StructField("pulled_at", TimestampType()), *account_fields]
    )
    return warehouse.snapshots("live/user_snapshots", schema, scope="state")


def start_landing(
    inputs: Inputs, warehouse: Warehouse, pace: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Start a stream that stores pages and rebuilds each affected (date, state) snapshot from all of its pages.

    Pulls have no last-page marker. A failed page may arrive later and invalidate its pull, in which case
    the snapshot falls back to an older pull, so older pages must be retained.
    """
    page_table = get_page_table(warehouse)
    snapshot_table = get_snapshot_table(warehouse)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        dated_df = batch_df.withColumn("as_of_date", utc_date("pulled_at"))
        page_table.replace_partitions(dated_df.withColumn("batch_id", lit(batch_id)))
        keys_df = dated_df.select("as_of_date", "state").distinct()
        for key_batch in collect_in_batches(keys_df, keys_df.columns):
            keys = [tuple(row.values()) for row in key_batch]
            stored_df = page_table.read_days({day for day, _ in keys})
            pages_df = filter_by_keys(
                stored_df,
                create_local_df(warehouse.spark, keys, keys_df.schema),
                prune_on="as_of_date",
            )
            snapshot_table.replace_snapshots(
                pulls.build_snapshot_rows(
                    pages_df, pulls.get_daily_pulls(pages_df), USERS_FEED
                ),
                keys,
            )

    stream_df = pulls.filter_pages_by_feed(
        inputs.stream("portal_pulls", pace.files_per_batch), USERS_FEED
    )
    return feed(stream_df, ingest_batch, warehouse, "user_pages", pace)


def stream_pull_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all account pages into an empty snapshot table, and return it."""
    warehouse = Warehouse.scratch(spark)
    start_landing(Inputs(spark, data_dir), warehouse).awaitTermination()
    return get_snapshot_table(warehouse).read()
