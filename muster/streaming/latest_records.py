"""Maintain the latest payload of each record as captures arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from muster.plans.bases.history import RECORD_KEY
from muster.sources.inputs import Inputs
from muster.sources.merge_log import MergeLog
from muster.sources.storage import Warehouse
from muster.streaming.feeding import StreamOptions, feed

LATEST_RECORDS_SCHEMA = """
    base_id string, table_name string, record_id string, as_of_date date, synced_at timestamp,
    created_time timestamp, fields string, first_synced_at timestamp"""


def get_latest_records_table(warehouse: Warehouse) -> MergeLog:
    """Return the table of latest payloads, with one row per record."""
    return MergeLog(warehouse, "live/latest_records", LATEST_RECORDS_SCHEMA, _newest)


def start_latest_records(
    inputs: Inputs, warehouse: Warehouse, pace: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Start the upsert stream. A late capture never overwrites a newer one, but may move ``first_synced_at`` earlier."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        get_latest_records_table(warehouse).add(
            _newest(batch_df.withColumn("first_synced_at", col("synced_at"))), batch_id
        )

    return feed(
        inputs.stream("base_records", pace.files_per_batch),
        upsert_batch,
        warehouse,
        "latest_records",
        pace,
    )


def stream_records_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all record captures into an empty table of latest payloads, and return it."""
    warehouse = Warehouse.scratch(spark)
    start_latest_records(Inputs(spark, data_dir), warehouse).awaitTermination()
    return get_latest_records_table(warehouse).read()


def _newest(versions: DataFrame) -> DataFrame:
    latest_version = F.max(struct("as_of_date", "synced_at", "created_time", "fields"))
    return (
        versions.groupBy(RECORD_KEY[::-1])
        .agg(
            latest_version.alias("newest"),
            F.min("first_synced_at").alias("first_synced_at"),
        )
        .select(*RECORD_KEY, "newest.*", "first_synced_at")
    )
