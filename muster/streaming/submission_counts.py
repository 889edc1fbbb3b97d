"""Streaming hourly counts of volunteer submissions, deduplicated because every capture redelivers all records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when
from pyspark.sql.streaming import StreamingQuery

from muster.functions.text import identifier
from muster.functions.times import utc_hour
from muster.operators.sharing import fence
from muster.operators.small import broadcast_if_small
from muster.plans.bases.entities import (
    CHECKLIST_SUBMISSIONS,
    INCIDENT_REPORTS,
    QUIZ_RESPONSES,
)
from muster.session import tuned
from muster.sources.inputs import Inputs
from muster.sources.storage import Table, Warehouse
from muster.streaming.feeding import StreamOptions, feed

SUBMISSION_KINDS = {
    "incident": INCIDENT_REPORTS,
    "checklist": CHECKLIST_SUBMISSIONS,
    "quiz": QUIZ_RESPONSES,
}
HOURLY_KEYS = ["state", "kind", "hour_start"]

# The deduplication state holds every record counted so far. RocksDB keeps it on disk rather than on the heap.
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def get_count_table(warehouse: Warehouse) -> Table:
    """Return the table of submission counts per state, kind and UTC hour of creation."""
    schema = "state string, kind string, hour_start timestamp, submissions bigint"
    return warehouse.table("live/submission_counts", schema, ["kind"])


def count_hourly_submissions(registry: DataFrame, records: DataFrame) -> DataFrame:
    """Count distinct records per state, kind and hour in a streaming or batch DataFrame of captures."""
    table_key = col("table_key")
    kind = coalesce(
        *(
            when(table_key.isin(sorted(entity.table_keys)), name)
            for name, entity in SUBMISSION_KINDS.items()
        )
    )
    keyed_df = records.dropna(subset="created_time").select(
        "base_id",
        "record_id",
        identifier("table_name").alias("table_key"),
        utc_hour("created_time").alias("hour_start"),
    )
    return (
        fence(keyed_df)
        .withColumn("kind", kind)
        .dropna(subset="kind")
        .join(
            broadcast_if_small(registry.where("enabled").select("base_id", "state")),
            "base_id",
        )
        .select(*HOURLY_KEYS, "base_id", "record_id")
        .dropDuplicates()
        .groupBy(HOURLY_KEYS)
        .agg(count("*").alias("submissions"))
    )


def start_counts(
    inputs: Inputs, warehouse: Warehouse, pace: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Start a stream that upserts changed hourly totals. Totals only increase, so the merge keeps the maximum."""

    def merge_totals(totals_df: DataFrame) -> DataFrame:
        return totals_df.groupBy(HOURLY_KEYS).agg(
            F.max("submissions").alias("submissions")
        )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        get_count_table(warehouse).upsert(batch_df, merge_totals)

    counts_df = count_hourly_submissions(
        inputs.base_sources, inputs.stream("base_records", pace.files_per_batch)
    )
    with tuned(warehouse.spark, STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER):
        return feed(counts_df, upsert_batch, warehouse, "submission_counts", pace)


def stream_submission_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all record captures into an empty table of hourly counts, and return it."""
    warehouse = Warehouse.scratch(spark)
    start_counts(Inputs(spark, data_dir), warehouse).awaitTermination()
    return get_count_table(warehouse).read()
