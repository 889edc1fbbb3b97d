"""Validate tracker layouts and unpivot each grid into one row per cell.

Users add and rename columns freely, so columns are unpivoted into rows to keep the schema stable.
A *read* is one workbook at one ``synced_at``. A sheet is never collected into one task: its layout is
computed with an aggregation, and only its header is joined back to its rows.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    coalesce,
    col,
    count_distinct,
    dense_rank,
    desc,
    exists,
    explode,
    expr,
    get,
    inline,
    lit,
    lower,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)

from muster.functions.places import STATE_NAMES, norm_state
from muster.functions.text import tidy
from muster.functions.times import office_date
from muster.operators.sharing import fence
from muster.operators.snapshots import get_latest_snapshot, top_row_per_key
from muster.sources.inputs import Inputs

PHASE_TABS = {
    "general": "Infrastructure (General)",
    "primary": "Infrastructure (Primary)",
}

# Row numbers are 1-based, as displayed in the sheet; cell indexes are 0-based.
GROUP_ROW, HEADER_ROW, FIRST_STATE_ROW = 2, 3, 4
NAME_CELL = 0
ABBREVIATION_CELL = 1
FIRST_DATA_CELL = 2

READ_KEYS = ["workbook_id", "synced_at"]
TAB_KEYS = [*READ_KEYS, "phase"]

CELL_SCHEMA = """
    workbook_id bigint, as_of_date date, phase string, sheet_tab string, sheet_row bigint,
    state_name_raw string, state_abbrev_raw string, col_index bigint, col_group string, col_name string,
    cell_value string, synced_at timestamp"""

# Rows are joined to their header in blocks of this size to spread a very large sheet across tasks.
BLOCK_ROWS = 5_000


def filter_phase_tabs(rows: DataFrame) -> DataFrame:
    """Return the rows that belong to a phase tab."""
    return rows.where(col("tab").isin(*PHASE_TABS.values()))


def state_rows(rows: DataFrame) -> DataFrame:
    """Return the phase tab rows below the header that have a state name."""
    labels = {
        "state_name_raw": _get_cell_text(NAME_CELL),
        "state_abbrev_raw": _get_cell_text(ABBREVIATION_CELL),
    }
    data_rows = _get_phase_rows(rows).where(col("row_no") >= FIRST_STATE_ROW)
    return data_rows.withColumns(labels).dropna(subset="state_name_raw")


def resolve_state_code() -> Column:
    """Resolve a state row's postal code from its abbreviation, falling back to its name."""
    return coalesce(norm_state("state_abbrev_raw"), norm_state("state_name_raw"))


def parse_tab_layouts(rows: DataFrame) -> DataFrame:
    """Return one row per read and phase tab with its size, named ``columns`` and the read's overall ``status``."""
    row_no = col("row_no")
    state_name = when(row_no >= FIRST_STATE_ROW, _get_cell_text(NAME_CELL))
    tabs = (
        _get_phase_rows(rows)
        .select(
            *TAB_KEYS,
            "row_no",
            state_name.alias("state_name"),
            when(row_no == GROUP_ROW, transform("cells", tidy)).alias("groups"),
            when(row_no == HEADER_ROW, transform("cells", tidy)).alias("names"),
        )
        .groupBy(TAB_KEYS)
        .agg(
            F.max("row_no").alias("last_row"),
            F.count("*").alias("sheet_rows"),
            F.count("state_name").alias("state_rows"),
            count_distinct("state_name").alias("states"),
            F.max("groups").alias("groups"),
            F.max("names").alias("names"),
        )
        .withColumns(
            {
                "columns": _parse_named_columns("names", "groups"),
                "as_of_date": office_date("synced_at"),
            }
        )
        .withColumn("cell_count", expr("state_rows * size(columns)"))
    )
    read_window = Window.partitionBy(READ_KEYS)
    has_state_header = lower(get("names", NAME_CELL)).eqNullSafe("state")
    status = (
        when(F.count("*").over(read_window) < len(PHASE_TABS), "missing_tab")
        .when(F.min("last_row").over(read_window) < FIRST_STATE_ROW, "too_few_rows")
        .when(~bool_and(has_state_header).over(read_window), "bad_header")
        .when(F.max("cell_count").over(read_window) == 0, "empty")
        .otherwise("ok")
    )
    return tabs.withColumn("status", status).drop("groups", "names")


def validate_reads(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the status of each read, flagging accepted reads with an unexpected number of states."""
    counts = {
        f"{phase}_states": when(col("phase") == phase, col("states")).otherwise(0)
        for phase in PHASE_TABS
    }
    has_unexpected_count = exists(
        array(*counts), lambda count: count != len(STATE_NAMES)
    )
    statuses = layouts.groupBy(*READ_KEYS, "status").agg(
        *(F.max(count).alias(name) for name, count in counts.items())
    )
    return (
        rows.select(READ_KEYS)
        .distinct()
        .withColumn("as_of_date", office_date("synced_at"))
        .join(statuses, READ_KEYS, "left")
        .fillna({"status": "missing_tab", **dict.fromkeys(counts, 0)})
        .withColumn("count_warning", (col("status") == "ok") & has_unexpected_count)
    )


def get_daily_accepted_tabs(layouts: DataFrame) -> DataFrame:
    """Return the non-empty tabs from the latest accepted read per workbook and day."""
    latest_first = Window.partitionBy("workbook_id", "as_of_date").orderBy(
        desc("synced_at")
    )
    accepted = layouts.where("status = 'ok'").withColumn(
        "age", dense_rank().over(latest_first)
    )
    return accepted.where("age = 1 AND cell_count > 0").drop("age")


def get_current_tabs(rows: DataFrame) -> DataFrame:
    """Return the latest tab per workbook and phase from :func:`get_daily_accepted_tabs`."""
    return top_row_per_key(
        get_daily_accepted_tabs(parse_tab_layouts(rows)),
        ["workbook_id", "phase"],
        ["as_of_date"],
    )


def unpivot_cells(
    rows: DataFrame, tabs: DataFrame, row_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Unpivot the tabs to one row per state row and named column. Blank cells are kept, as they mark pending work.

    ``row_columns`` adds columns that are computed once per state row rather than once per cell.
    """
    blocks = explode(sequence(lit(0), expr(f"last_row div {BLOCK_ROWS}")))
    headers = tabs.select(*TAB_KEYS, "as_of_date", "columns", blocks.alias("block"))
    return (
        state_rows(rows)
        .withColumn("block", expr(f"row_no div {BLOCK_ROWS}"))
        .join(headers, [*TAB_KEYS, "block"])
        .withColumns(row_columns or {})
        .transform(fence)
        .select("*", inline("columns"))
        .select(
            "workbook_id",
            "as_of_date",
            "phase",
            col("tab").alias("sheet_tab"),
            col("row_no").cast("bigint").alias("sheet_row"),
            "state_name_raw",
            "state_abbrev_raw",
            col("col_index").cast("bigint"),
            "col_group",
            "col_name",
            _get_cell_text(col("col_index")).alias("cell_value"),
            "synced_at",
            *(row_columns or ()),
        )
    )


def get_current_cells(inputs: Inputs, with_state: bool = False) -> DataFrame:
    """Return the latest day's cells per workbook and phase, from stored cells or by unpivoting only that day."""
    row_columns = {"state": resolve_state_code()} if with_state else {}
    if inputs.has("tracker_cells"):
        index = inputs.index_of("tracker_cells")
        return get_latest_snapshot(
            inputs.tracker_cells, ["workbook_id", "phase"], index=index
        ).withColumns(row_columns)
    return unpivot_cells(
        inputs.tracker_rows, get_current_tabs(inputs.tracker_rows), row_columns
    )


def get_current_cell_counts(inputs: Inputs) -> DataFrame:
    """Return rows whose ``cell_count`` sums to each tab's :func:`get_current_cells` count, without unpivoting."""
    if inputs.has("tracker_cells"):
        return get_current_cells(inputs).withColumn("cell_count", lit(1))
    return get_current_tabs(inputs.tracker_rows)


def _get_phase_rows(rows: DataFrame) -> DataFrame:
    tab = col("tab")
    phase = coalesce(*(when(tab == name, phase) for phase, name in PHASE_TABS.items()))
    return filter_phase_tabs(rows).withColumn("phase", phase)


def _get_cell_text(index: int | Column) -> Column:
    return tidy(get("cells", index))


def _parse_named_columns(names: str, groups: str) -> Column:
    def build_column_metadata(name: Column, index: Column) -> Column:
        # Forward-fill the group label, which appears only above the first column of its group.
        group = try_element_at(array_compact(F.slice(groups, 1, index + 1)), lit(-1))
        return struct(
            index.alias("col_index"), group.alias("col_group"), name.alias("col_name")
        )

    def is_data_column(column: Column) -> Column:
        return (column["col_index"] >= FIRST_DATA_CELL) & column["col_name"].isNotNull()

    return F.filter(
        transform(coalesce(names, array()), build_column_metadata), is_data_column
    )
