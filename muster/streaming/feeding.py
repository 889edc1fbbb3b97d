"""Helpers for starting a streaming query that writes to a warehouse table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from muster.sources.storage import Warehouse


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and batch size options. By default, a stream processes all available files and stops."""

    every: str | None = None
    """The trigger interval at which to poll for new files, such as ``"5 minutes"``."""

    files_per_batch: int | None = None


def feed(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    name: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``write_batch``, resuming from checkpoint ``name``."""
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode("update")
        .option("checkpointLocation", warehouse.path(f"progress/{name}"))
        .trigger(**trigger)
        .start()
    )
