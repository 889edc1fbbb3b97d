"""Ingest tracker reads into a date-partitioned table of cells."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    create_map,
    explode,
    expr,
    lit,
    pmod,
    unix_micros,
    when,
)

from muster.functions.times import office_date
from muster.jobs.publish import refresh_views
from muster.jobs.report import FAILURE, WARNING, Outcome, Report
from muster.operators.joins import lookup_join
from muster.operators.small import broadcast_if_small, collect_small
from muster.plans.trackers import grid, reports
from muster.session import checkpoint
from muster.sources.inputs import SCHEMAS, IndexedTable, Inputs
from muster.sources.paths import Note
from muster.sources.row_archive import RowArchive
from muster.sources.stamps import IngestionLog
from muster.sources.storage import Table, Warehouse

# There are too many workbooks to partition by workbook. Ranges of consecutive ids are assigned to buckets round-robin,
# and each date's bucket count scales with its cell count. A small program therefore has few partitions even with sparse
# ids, and in a large one a workbook read rewrites only about a thousandth of that date's data.
WORKBOOKS_PER_RUN = 16
CELLS_PER_BUCKET = 1_000_000
MIN_BUCKETS = 8
BUCKETS = 1024


def cell_table(warehouse: Warehouse) -> Table:
    """Return the table of cells for all workbooks and dates."""
    return warehouse.table(
        "tracker_cells", f"{grid.CELL_SCHEMA}, bucket bigint", ["as_of_date", "bucket"]
    )


def read_stamps(warehouse: Warehouse) -> IngestionLog:
    """Return the ingestion log that tracks which read is loaded for each workbook and date."""
    return IngestionLog(warehouse, "tracker_cells", "workbook_id", "bigint")


def tracker_row_archive(warehouse: Warehouse) -> RowArchive:
    """Return the archive of phase tab rows from all reads, which lets a late-arriving tab or row complete its read."""
    return RowArchive(
        warehouse,
        "tracker_cells",
        SCHEMAS["tracker_rows"],
        *grid.READ_KEYS,
        ["tab", "row_no"],
    )


def with_archived_rows(inputs: Inputs, warehouse: Warehouse) -> Inputs:
    """Return the inputs with each incoming read's phase tab rows combined with its archived rows, as in a capture."""
    if not inputs.has("tracker_rows"):
        return inputs
    combined_df = tracker_row_archive(warehouse).completed(
        grid.filter_phase_tabs(_with_as_of_date(inputs.tracker_rows))
    )
    return inputs.with_frames(tracker_rows=combined_df.drop("as_of_date"))


def get_indexed_cells(warehouse: Warehouse) -> IndexedTable:
    """Return the stored cells with an index of each workbook's dates and phases, built from the ingestion log."""
    ingestion_log = read_stamps(warehouse)
    index_df = ingestion_log.standing().select(
        *ingestion_log.key, explode("filled").alias("phase")
    )
    return IndexedTable(index_df, cell_table(warehouse).read())


def capture_trackers(inputs: Inputs, warehouse: Warehouse) -> Outcome:
    """Overwrite both phases of each workbook-day with its latest read that has a valid layout, unless already loaded.

    A read's rows may arrive in any batches and order, and validation uses all rows received so far. A rejected read
    changes no cells, because a stale snapshot is better than one with misaligned columns. Additional rows can make a
    layout valid but never invalid, so a landed read is never rolled back.
    """
    report = Report(warehouse, "tracker_capture")
    incoming_df = _drop_expired_reads(
        _with_as_of_date(inputs.tracker_rows), warehouse, report
    )
    rows_df = (
        tracker_row_archive(warehouse)
        .keep(grid.filter_phase_tabs(incoming_df))
        .drop("as_of_date")
    )
    layouts_df = checkpoint(grid.parse_tab_layouts(rows_df))
    checks_df = grid.validate_reads(incoming_df, layouts_df)
    report.note_each(
        checks_df.where("status <> 'ok'"),
        FAILURE,
        "read_rejected",
        grid.READ_KEYS,
        ["status"],
    )
    count_cols = ["general_states", "primary_states"]
    report.note_each(
        checks_df.where("count_warning"),
        WARNING,
        "unexpected_state_count",
        grid.READ_KEYS,
        count_cols,
    )

    ingestion_log = read_stamps(warehouse)
    accepted_df = grid.get_daily_accepted_tabs(layouts_df)
    reads_df = accepted_df.groupBy(ingestion_log.key).agg(
        unix_micros(F.max("synced_at")).alias("stamp"),
        F.sum("sheet_rows").alias("parts"),
        F.sum("cell_count").alias("cell_count"),
        collect_set(when(col("cell_count") > 0, col("phase"))).alias("filled"),
    )
    pending_df = checkpoint(ingestion_log.due(reads_df))
    if daily_counts := collect_small(
        pending_df.groupBy("as_of_date").agg(F.sum("cell_count").alias("cells")),
        "dates",
    ):
        bucket = _bucket(
            cell_table(warehouse),
            {row["as_of_date"]: row["cells"] for row in daily_counts},
        )
        cells_df = grid.unpivot_cells(
            rows_df, accepted_df.join(pending_df, ingestion_log.key, "left_semi")
        )
        cell_table(warehouse).replace_groups(
            cells_df.select("*", bucket), pending_df.select(*ingestion_log.key, bucket)
        )
        ingestion_log.record(pending_df)
    refresh_views(warehouse, report, "tracker_rows")
    return report.close()


def preview_trackers(
    inputs: Inputs, warehouse: Warehouse | None = None
) -> dict[str, DataFrame]:
    """Dry-run a capture, returning each read's validation status and each column's count of populated cells.

    Exposes no cell text and writes nothing. If a warehouse is given, archived rows are included as in a capture.
    """
    rows_df = (
        inputs if warehouse is None else with_archived_rows(inputs, warehouse)
    ).tracker_rows
    layouts_df = grid.parse_tab_layouts(rows_df)
    return {
        "reads": grid.validate_reads(inputs.tracker_rows, layouts_df),
        "columns": reports.count_filled_cells(
            rows_df, grid.get_daily_accepted_tabs(layouts_df)
        ),
    }


def tracker_capture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and unpivot all tracker reads, and return the stored cells."""
    warehouse = Warehouse.scratch(spark)
    capture_trackers(Inputs(spark, data_dir), warehouse)
    return cell_table(warehouse).read().drop("bucket")


def _with_as_of_date(df: DataFrame) -> DataFrame:
    return df.withColumn("as_of_date", office_date("synced_at"))


def _bucket(table: Table, cells: Mapping[date, int]) -> Column:
    """Build the ``bucket`` partition column. ``cells`` maps each date to the number of cells about to be written.

    A date's bucket count is persisted before its first write and never changes; otherwise a later read would miss the
    cells it should replace. The count is at least the previous date's, because the first batch may be a small part of
    the day's data. An existing date with no recorded count defaults to :data:`BUCKETS`.
    """
    table.settle()
    metadata_file = Note(table.spark, f"{table.path}.buckets")
    bucket_counts = metadata_file.read() or {}
    if new_days := sorted(
        day
        for day in cells
        if str(day) not in bucket_counts and not table.day_folders([day])
    ):
        for day in new_days:
            previous_day = max(
                (known_day for known_day in bucket_counts if known_day < str(day)),
                default=None,
            )
            num_buckets = max(
                cells[day] // CELLS_PER_BUCKET,
                bucket_counts.get(previous_day, MIN_BUCKETS),
            )
            bucket_counts[str(day)] = min(num_buckets, BUCKETS)
        metadata_file.write(bucket_counts)
    count_map = create_map(
        *(
            lit(item)
            for day in cells
            for item in (day, bucket_counts.get(str(day), BUCKETS))
        )
    )
    return pmod(
        expr(f"workbook_id div {WORKBOOKS_PER_RUN}"), count_map[col("as_of_date")]
    ).alias("bucket")


def _drop_expired_reads(
    incoming_df: DataFrame, warehouse: Warehouse, report: Report
) -> DataFrame:
    """Drop and report incoming rows for currently loaded reads whose archived rows have expired.

    Otherwise, a partial delivery would overwrite all of the read's cells.
    """
    ingestion_log = read_stamps(warehouse)
    archive = tracker_row_archive(warehouse)
    if not ingestion_log.table.exists():
        return incoming_df
    loaded_reads_df = ingestion_log.standing().selectExpr(
        *ingestion_log.key, "timestamp_micros(stamp) AS synced_at"
    )
    matched_reads_df = (
        incoming_df.select(archive.capture)
        .distinct()
        .join(loaded_reads_df, archive.capture)
    )
    expired_df = checkpoint(archive.missing(matched_reads_df))
    if expired_df.isEmpty():
        return incoming_df
    report.note_each(
        expired_df, WARNING, "pages_expired", grid.READ_KEYS, ["as_of_date"]
    )
    return lookup_join(
        incoming_df, broadcast_if_small(expired_df), archive.capture, "left_anti"
    )
