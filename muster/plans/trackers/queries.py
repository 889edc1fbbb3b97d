"""Predefined tracker queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from muster.plans.trackers import grid, reports
from muster.sources.inputs import Inputs, InputSource


def tracker_layout_checks(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Report whether each tracker read's layout allows a complete snapshot, with the reason if it does not."""
    rows = Inputs(spark, data_dir).tracker_rows
    return grid.validate_reads(rows, grid.parse_tab_layouts(rows))


def tracker_state_codes(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Map manually entered state names and abbreviations to postal codes."""
    return reports.resolve_state_labels(Inputs(spark, data_dir).tracker_rows)


def tracker_cells_parsed(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Parse each current tracker cell into a verdict, links and a note."""
    return reports.parse_cells(
        grid.get_current_cells(Inputs(spark, data_dir), with_state=True)
    )


def tracker_links(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Extract the labelled links from the current tracker cells."""
    return reports.extract_cell_links(grid.get_current_cells(Inputs(spark, data_dir)))


def tracker_fill_counts(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Count the states that have filled in each tracker column, per day."""
    rows = Inputs(spark, data_dir).tracker_rows
    return reports.count_filled_cells(
        rows, grid.get_daily_accepted_tabs(grid.parse_tab_layouts(rows))
    )


def tracker_header_drift(spark: SparkSession, data_dir: InputSource) -> DataFrame:
    """Return the tracker columns added, renamed or removed between consecutive snapshots."""
    return reports.detect_header_changes(
        grid.get_daily_accepted_tabs(
            grid.parse_tab_layouts(Inputs(spark, data_dir).tracker_rows)
        )
    )
