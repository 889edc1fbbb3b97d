"""Tests for tracker layout validation, unpivoting and reports."""

from muster.jobs.report import findings_table
from muster.jobs.tracker_capture import capture_trackers, cell_table
from muster.plans.trackers import grid, queries
from tests.builders import ZERO_WIDTH, at, make_date, rows, make_sheet_rows

VALID_SHEET_ROWS = [[], ["State", "Abbrev", "Quiz"], ["Ohio", "OH", "YES"]]


def build_workbook_rows(
    synced_at, general=VALID_SHEET_ROWS, primary=VALID_SHEET_ROWS, workbook_id: int = 1
) -> list[dict]:
    return [
        *make_sheet_rows(synced_at, "general", general, workbook_id),
        *make_sheet_rows(synced_at, "primary", primary, workbook_id),
    ]


def test_layout_checks_report_status_for_each_error(spark, given):
    blank_header_sheet = [[], [" STATE ", "Abbrev", " "], ["Ohio", "OH", "YES"]]
    tracker_rows = [
        *make_sheet_rows(at(1), "notes", VALID_SHEET_ROWS),
        *make_sheet_rows(at(2), "general", VALID_SHEET_ROWS),
        *build_workbook_rows(at(3), primary=VALID_SHEET_ROWS[:2]),
        *build_workbook_rows(at(4), general=[[], ["", "State"], ["Ohio"]]),
        *build_workbook_rows(at(5), blank_header_sheet, blank_header_sheet),
        *build_workbook_rows(at(6), blank_header_sheet),
    ]
    checks_df = queries.tracker_layout_checks(spark, given(tracker_rows=tracker_rows))
    assert [
        row[1:]
        for row in rows(
            checks_df, "synced_at", "status", "general_states", "count_warning"
        )
    ] == [
        ("missing_tab", 0, False),
        ("missing_tab", 1, False),
        ("too_few_rows", 1, False),
        ("bad_header", 1, False),
        ("empty", 1, False),
        ("ok", 1, True),
    ]


def test_unpivot_forward_fills_column_groups_and_keeps_blank_cells(spark, given):
    general = [
        ["", "", "", "Learning", ""],
        ["State", "Abbrev", "Lead", "", "Notes", "Notes"],
        [
            "Lousiana",
            "??",
            ZERO_WIDTH,
            "unnamed",
            "TBD - see\nPlan: https://x.example/p.",
        ],
        [" ", "XX", "no state"],
    ]
    inputs = given(tracker_rows=build_workbook_rows(at(20), general))
    cells_df = queries.tracker_cells_parsed(spark, inputs).where("phase = 'general'")
    assert rows(
        cells_df,
        "col_index",
        "state",
        "col_group",
        "verdict_token",
        "primary_url",
        "note",
    ) == [
        (2, "LA", None, None, None, None),
        (4, "LA", "Learning", "TBD", "https://x.example/p", "TBD - see"),
        (5, "LA", "Learning", None, None, None),
    ]
    counts_df = queries.tracker_fill_counts(spark, inputs).where("phase = 'general'")
    assert [row[3:] for row in rows(counts_df)] == [
        ("Lead", 1, 1, 1, 1, 1),
        ("Notes", 2, 2, 1, 1, 1),
    ]


def test_unpivot_keeps_all_rows_of_multi_block_sheet(spark, given, monkeypatch):
    monkeypatch.setattr(grid, "BLOCK_ROWS", 7)
    inputs = given(
        tracker_rows=build_workbook_rows(
            at(20),
            [
                *VALID_SHEET_ROWS[:2],
                *[["Ohio", "OH", f"https://x.example/{n}"] for n in range(53)],
            ],
        )
    )
    assert rows(queries.tracker_links(spark, inputs), "sheet_row") == list(range(4, 57))


def test_header_drift_reports_shifted_columns_as_renamed(spark, given):
    extra_column_sheet = [[], ["State", "Abbrev", "Map", "Quiz"], ["Ohio"]]
    tracker_rows = [
        *build_workbook_rows(at(9)),
        *make_sheet_rows(at(12), "general", extra_column_sheet),
        *build_workbook_rows(at(15), extra_column_sheet),
        *build_workbook_rows(at(20)),
    ]
    drift_df = queries.tracker_header_drift(spark, given(tracker_rows=tracker_rows))
    assert rows(drift_df, "as_of_date", "col_index", "previous_date", "change") == [
        (make_date(15), 2, make_date(9), "renamed"),
        (make_date(15), 3, make_date(9), "added"),
        (make_date(20), 2, make_date(15), "renamed"),
        (make_date(20), 3, make_date(15), "removed"),
    ]


def test_capture_replaces_daily_snapshot_per_workbook_and_skips_rejected_reads(
    given, warehouse
):
    assert not capture_trackers(
        given(
            tracker_rows=[
                *build_workbook_rows(at(20)),
                *build_workbook_rows(at(20), workbook_id=2),
            ]
        ),
        warehouse,
    ).failed

    # 02:00 UTC on the 21st is still the 20th in the office time zone.
    edited_rows = build_workbook_rows(
        at(21, 2),
        [*VALID_SHEET_ROWS[:2], ["Ohio", "OH", "NO"]],
        [[], ["State"], ["Ohio"]],
    )
    evening_inputs = given(
        tracker_rows=[
            *edited_rows,
            *make_sheet_rows(at(21, 3), "general", VALID_SHEET_ROWS),
            *make_sheet_rows(at(21, 3), "general", VALID_SHEET_ROWS, 2),
        ]
    )
    for _ in range(2):
        assert capture_trackers(evening_inputs, warehouse).failures == 2
        assert rows(
            cell_table(warehouse).read(),
            "workbook_id",
            "as_of_date",
            "phase",
            "cell_value",
        ) == [
            (1, make_date(20), "general", "NO"),
            (2, make_date(20), "general", "YES"),
            (2, make_date(20), "primary", "YES"),
        ]
    rejected_df = (
        findings_table(warehouse, "tracker_capture")
        .read()
        .where("severity = 'failure'")
    )
    assert rows(rejected_df, "detail") == ['{"status":"missing_tab"}'] * 2


def test_state_is_resolved_by_abbreviation_then_name_without_fuzzy_matching(
    spark, given
):
    labels = [
        ["Ohio", "p.a."],
        [" Ohio ", "p.a."],
        [f"Washington,{ZERO_WIDTH}D.C.", "??"],
        ["Ohioo"],
        ["", "TX"],
    ]
    inputs = given(
        tracker_rows=make_sheet_rows(
            at(20), "general", [*VALID_SHEET_ROWS[:2], *labels]
        )
    )
    assert rows(queries.tracker_state_codes(spark, inputs)) == [
        ("Ohio", "p.a.", "PA", "abbrev", 2),
        ("Ohioo", None, None, None, 1),
        (f"Washington,{ZERO_WIDTH}D.C.", "??", "DC", "name", 1),
    ]
