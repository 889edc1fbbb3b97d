"""Reports on the contents of unpivoted tracker cells and on tracker changes over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lag,
    map_from_arrays,
    map_zip_with,
    posexplode,
    size,
    when,
)

from muster.functions import cells
from muster.functions.places import norm_state
from muster.operators.sharing import fence
from muster.plans.trackers import grid

CELL_KEYS = ["workbook_id", "phase", "sheet_row", "col_index"]
STATE_LABEL_COLUMNS = ["state_name_raw", "state_abbrev_raw"]


def resolve_state_labels(rows: DataFrame) -> DataFrame:
    """Resolve each distinct state label to a postal code. A null code means a new alias is needed."""
    resolved_by = when(norm_state("state_abbrev_raw").isNotNull(), "abbrev").when(
        isnotnull("state"), "name"
    )
    return (
        grid.state_rows(rows)
        .groupBy(STATE_LABEL_COLUMNS)
        .agg(count("*").alias("row_count"))
        .withColumn("state", grid.resolve_state_code())
        .select(
            *STATE_LABEL_COLUMNS, "state", resolved_by.alias("resolved_by"), "row_count"
        )
    )


def parse_cells(tracker_cells: DataFrame) -> DataFrame:
    """Parse each unpivoted cell into a verdict, links and a note. The input must have a ``state`` column."""
    return (
        tracker_cells.withColumn("cell_text", cells.clean_cell_text("cell_value"))
        .withColumn("links", cells.links(col("cell_text")))
        .select(
            *CELL_KEYS,
            "as_of_date",
            "state",
            "col_name",
            "col_group",
            "cell_text",
            cells.verdict("cell_text").alias("verdict_token"),
            "links",
            size("links").cast("bigint").alias("link_count"),
            get("links", 0)["url"].alias("primary_url"),
            cells.note("cell_text").alias("note"),
        )
    )


def extract_cell_links(tracker_cells: DataFrame) -> DataFrame:
    """Return one row per link in each unpivoted cell, numbered from 1 within the cell."""
    links = posexplode(cells.links(cells.clean_cell_text("cell_value"))).alias(
        "index", "link"
    )
    return (
        tracker_cells.where(col("cell_value").contains("://"))
        .select(*CELL_KEYS, "col_name", links)
        .selectExpr(*CELL_KEYS, "index + 1 AS link_no", "col_name", "link.*")
    )


def count_filled_cells(rows: DataFrame, accepted_tabs: DataFrame) -> DataFrame:
    """Count filled cells and states per day and column name. The output contains no cell text.

    Totals are derived from each tab's layout, so only the filled cells need to be aggregated.
    """
    accepted_tabs = fence(accepted_tabs)
    group_keys = ["workbook_id", "as_of_date", "phase", "col_name"]
    totals = (
        accepted_tabs.select("*", inline("columns"))
        .groupBy(group_keys)
        .agg(
            count("*").alias("sheet_columns"),
            F.sum("state_rows").alias("cells"),
            F.max("states").alias("states"),
        )
    )
    filled_counts = (
        grid.unpivot_cells(rows, accepted_tabs)
        .dropna(subset="cell_value")
        .groupBy(group_keys)
        .agg(
            count("*").alias("filled_cells"),
            count_distinct("state_name_raw").alias("states_filled"),
        )
    )
    return (
        totals.join(filled_counts, group_keys, "left")
        .select(
            *group_keys,
            "sheet_columns",
            "cells",
            "filled_cells",
            "states",
            "states_filled",
        )
        .fillna(0, ["filled_cells", "states_filled"])
    )


def detect_header_changes(accepted_tabs: DataFrame) -> DataFrame:
    """Return the column positions whose name differs from the tab's previous accepted snapshot."""
    tab_window = Window.partitionBy("workbook_id", "phase").orderBy("as_of_date")
    names_by_index = map_from_arrays("columns.col_index", "columns.col_name")
    name_pairs = map_zip_with(
        "old_names", "new_names", lambda _, old, new: array(old, new)
    )
    change = (
        when(isnull("old_name"), "added")
        .when(isnull("new_name"), "removed")
        .otherwise("renamed")
    )
    return (
        accepted_tabs.withColumn("new_names", names_by_index)
        .withColumns(
            {
                "old_names": lag("new_names").over(tab_window),
                "previous_date": lag("as_of_date").over(tab_window),
            }
        )
        .select("*", explode(name_pairs).alias("index", "pair"))
        .selectExpr(
            "workbook_id",
            "phase",
            "as_of_date",
            "bigint(index) AS col_index",
            "previous_date",
            "pair[0] AS old_name",
            "pair[1] AS new_name",
        )
        .where("old_name IS DISTINCT FROM new_name")
        .withColumn("change", change)
    )
