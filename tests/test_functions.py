"""Test column functions on edge cases where they differ from Spark's default behavior."""

import re
from datetime import date, datetime, timezone

import pytest
from hypothesis import given as for_all
from hypothesis import settings, strategies
from pyspark.sql.functions import array, expr

from muster.functions import cells, contacts, identity, reading, text, times
from muster.functions.places import STATE_NAMES, norm_state
from muster.functions.sql import register_functions
from tests.builders import NBSP, ZERO_WIDTH, at, check, evaluate_column_function


def utc_datetime(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def test_tidy_trims_unicode_whitespace_but_not_zero_width_characters(spark):
    cases = {
        f"\t a b{NBSP}\n": "a b",
        "\N{IDEOGRAPHIC SPACE}": None,
        "": None,
        None: None,
        ZERO_WIDTH: ZERO_WIDTH,
    }
    check(spark, text.tidy, cases)


def test_identifier_normalizes_to_snake_case(spark):
    cases = {
        " Incident  reports": "incident_reports",
        "2nd Contact?": "_2nd_contact",
        "Señales vistas": "se_ales_vistas",
        "a__b": "a_b",
        "★": "_unnamed",
        None: "_unnamed",
    }
    check(spark, text.identifier, cases)


def test_normalizes_email_and_phone(spark):
    check(
        spark,
        identity.norm_email,
        {f" Émile@X.example{NBSP}": "émile@x.example", "  ": None, None: None},
    )
    check(
        spark,
        identity.norm_phone,
        {"+1 (100) 555-0100": "1005550100", "ext. 12": "12", "none": None, "١٢٣": None},
    )


def test_names_split_at_the_first_ascii_space(spark):
    check(
        spark,
        identity.given_name,
        {"Ada van Lee": "Ada", f"Ada{NBSP}Lee": f"Ada{NBSP}Lee", None: None},
    )
    check(
        spark,
        identity.family_name,
        {"Ada \t van Lee": "van Lee", "Ada": None, None: None},
    )


def test_normalizes_states_without_fuzzy_matching(spark):
    cases = {
        "oh": "OH",
        f"new{NBSP}york.": "NY",
        f"{ZERO_WIDTH}Texas": "TX",
        "Washington, D.C.": "DC",
        "Lousiana": "LA",
        "Pensylvania": None,
        "Puerto Rico": None,
        None: None,
    }
    check(
        spark,
        norm_state,
        {**cases, **{name: code for code, name in STATE_NAMES.items()}},
    )


@pytest.mark.parametrize(
    "function", [identity.norm_email, identity.norm_phone, norm_state]
)
def test_sql_functions_match_column_functions(spark, function):
    register_functions(spark)
    values = [
        f"\tA@X.example{NBSP}",
        "+1 100 555 0100",
        f" new{ZERO_WIDTH} york.",
        "d.c.",
        "",
        None,
    ]
    sql_results = evaluate_column_function(
        spark, lambda _: expr(f"{function.__name__}(value)"), values
    )
    assert sql_results == evaluate_column_function(spark, function, values)


def test_integers_and_booleans_are_parsed_strictly(spark):
    check(
        spark,
        reading.read_integer,
        {" +7\t": 7, "-007": -7, "7.0": None, "1e3": None, str(2**63): None, "": None},
    )
    check(
        spark,
        reading.read_rounded,
        {
            "7.0": 7,
            "2.5": 3,
            "-2.5": -3,
            "0.49": 0,
            "1e2": 100,
            "1e30": None,
            "NaN": None,
        },
    )
    check(
        spark,
        reading.read_boolean,
        {"TRUE": True, "false": False, "Yes": None, "1": None, "t": None, None: None},
    )


def test_invalid_dates_and_times_parse_to_null(spark):
    check(
        spark,
        reading.read_date,
        {
            " 2024-02-29": date(2024, 2, 29),
            "2026-02-29": None,
            "2026": None,
            "2026-1-5": None,
        },
    )
    check(
        spark,
        reading.read_time,
        {"07:30:00 ": "07:30:00", "24:00:00": None, "7:30:00": None, "07:30": None},
    )


def test_timestamps_without_offset_default_to_utc(spark):
    cases = {
        "2026-10-20 10:00:00": at(20),
        "2026-10-20T10:00:00.250Z": at(20).replace(microsecond=250_000),
        "2026-10-20T06:00:00-04:00": at(20),
        "2026-10-20": at(20, 0),
        "2026-10-20 10:00": None,
        "10/20/2026": None,
        "0000-01-01": None,
    }
    check(spark, reading.read_timestamp, cases)
    check(
        spark,
        reading.read_plain_timestamp,
        {"2026-10-20 10:00:00": at(20), "2026-10-20T10:00:00": None},
    )


def test_wall_clock_ignores_the_offset(spark):
    expected = datetime(2026, 10, 20, 6)
    cases = {
        "2026-10-20T06:00:00-04:00": expected,
        "2026-10-20 06:00:00": expected,
        "2026-10-20 soon": None,
    }
    check(spark, reading.read_wall_clock, cases)


def test_truncates_timestamps_to_date_and_hour(spark):
    check(
        spark,
        times.utc_date,
        {
            at(20, 23, 59): date(2026, 10, 20),
            utc_datetime(1969, 12, 31, 23): date(1969, 12, 31),
        },
        "timestamp",
    )
    check(spark, times.utc_hour, {at(20, 23, 59): at(20, 23), None: None}, "timestamp")
    check(
        spark,
        times.office_date,
        {at(20, 3, 59): date(2026, 10, 19), at(20, 4): date(2026, 10, 20)},
        "timestamp",
    )


def test_office_labels_follow_office_dst_regardless_of_session_timezone(spark):
    cases = {
        utc_datetime(2026, 11, 1, 5, 30): "2026-11-01 01:30 AM",
        utc_datetime(2026, 11, 1, 6, 30): "2026-11-01 01:30 AM",
        # This local time falls in a DST gap in the test session's time zone.
        utc_datetime(2026, 10, 4, 6, 30): "2026-10-04 02:30 AM",
        at(5, 23, 30): "2026-10-05 07:30 PM",
        None: None,
    }
    check(spark, times.office_label, cases, "timestamp")


def test_verdict_requires_separator_before_trailing_text(spark):
    cases = {
        "yes - done": "YES",
        "N/A (none)": "N/A",
        "na": "NA",
        "tbd:": "TBD",
        "No data yet": None,
        "National": None,
    }
    check(spark, cells.verdict, cases)


def test_cell_lines_are_parsed_into_links_and_note(spark):
    cell = "Quiz: https://a.example/q).\n\n see below \nhttps://a.example/1 or http://a.example/2\nHTTP://NO.example"
    links = [
        {"link_label": "Quiz", "url": "https://a.example/q"},
        {"link_label": "or", "url": "https://a.example/1"},
    ]
    check(spark, cells.links, {cell: links, "https:// alone": [], None: []})
    check(
        spark,
        cells.note,
        {cell: "see below | HTTP://NO.example", "https://a.example": None, None: None},
    )


def test_masking_counts_unicode_code_points(spark):
    check(
        spark,
        contacts.mask_name,
        {f" Zoë{NBSP}van  𝒜𝒷": "Z.. v.. 𝒜.", "": "", None: None},
    )
    check(spark, contacts.mask_phone, {"1005550142": "***42", None: None})


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@for_all(
    strategies.lists(
        strategies.text("aé𝒜1٢_.+-@@( \n", max_size=40), min_size=40, max_size=80
    )
)
def test_linear_time_regexes_match_reference_regexes(spark, notes):
    email_re = re.compile(r"[\w.+-]+@[\w-]+\.[\w.-]*\w")
    phone_re = re.compile(r"\+?\d[\d\-.()\s]{8,}\d")
    notes = [*notes, "a@b+c@d", "x a@b.c 100-555-0100 a@b.c +1 (100) 555.0101"]

    for pattern, split in (
        (email_re, contacts.split_email),
        (phone_re, contacts.split_phone),
    ):
        expected = [
            [
                match[0] if (match := pattern.search(note)) else None,
                pattern.sub("", note, 1),
            ]
            for note in notes
        ]
        assert (
            evaluate_column_function(spark, lambda column: array(*split(column)), notes)
            == expected
        )
    masked = [
        re.sub(r"[\w.+-]+@[\w.-]+", lambda match: match[0][:2] + "***@***", note)
        for note in notes
    ]
    assert evaluate_column_function(spark, contacts.mask_emails, notes) == masked


def test_extracts_email_from_end_of_large_note(spark):
    note = "x" * 2_000_000 + " @ ada@x.example"
    assert evaluate_column_function(
        spark, lambda column: contacts.split_email(column)[0], [note]
    ) == ["ada@x.example"]
