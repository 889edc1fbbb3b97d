"""Export each event's roster and session summary for its hosts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from muster.parallel import map_concurrently
from muster.plans.events import signups
from muster.sources.extracts import ExtractStore
from muster.sources.inputs import Inputs
from muster.sources.storage import Warehouse

SUMMARY_COLUMNS = ["session_et", "signups", "cancelled", "active", "people"]


def roster_extracts(warehouse: Warehouse) -> ExtractStore:
    """Return the extract store for signups, with one directory per event."""
    return _build_event_extracts(warehouse, "roster", signups.ROSTER_COLUMNS)


def summary_extracts(warehouse: Warehouse) -> ExtractStore:
    """Return the extract store for per-session counts followed by a total row, with one directory per event."""
    return _build_event_extracts(warehouse, "summary", SUMMARY_COLUMNS)


def export_events(
    inputs: Inputs, warehouse: Warehouse, event_id: int | None = None
) -> DataFrame:
    """Overwrite the roster and summary of every event, or only ``event_id``, and return the roster rows."""
    event_signups = inputs.event_signups
    if event_id is not None:
        event_signups = event_signups.where(col("event_id") == event_id)
    rosters = signups.number_roster_rows(signups.build_roster_rows(event_signups))
    outputs = [
        (roster_extracts(warehouse), rosters, ["row_no"]),
        (
            summary_extracts(warehouse),
            signups.summarize_sessions(rosters),
            signups.session_sort_order(),
        ),
    ]
    if event_id is not None and rosters.isEmpty():
        for extracts, _, _ in outputs:
            extracts.write_empty([(event_id,)])
    else:
        write = ExtractStore.replace_all if event_id is None else ExtractStore.write
        map_concurrently(warehouse.spark, lambda output: write(*output), outputs)
    return rosters


def event_roster_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all event rosters and summaries, and return the roster rows numbered within each event."""
    return export_events(Inputs(spark, data_dir), Warehouse.scratch(spark))


def _build_event_extracts(
    warehouse: Warehouse, name: str, columns: list[str]
) -> ExtractStore:
    headers = {column: column for column in columns}
    return ExtractStore(
        warehouse.spark,
        warehouse.path(f"extracts/events/{name}"),
        "event_id bigint",
        None,
        headers,
    )
