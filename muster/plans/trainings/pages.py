"""Parse the three types of crawled page: training lists, training detail pages and rosters.

A page may be fetched several times in a crawl, and only the latest fetch is used. Pages are parsed
before deduplication, so only extracted values are shuffled, never HTML.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    array_prepend,
    array_size,
    coalesce,
    col,
    get,
    instr,
    isnotnull,
    isnull,
    lower,
    ltrim,
    max_by,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    reverse,
    rtrim,
    sort_array,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    upper,
    when,
)

from muster.functions import html_text as html
from muster.functions.binding import let
from muster.functions.reading import read_date, read_integer, read_time, read_wall_clock
from muster.functions.text import all_matches, empty_as_null, first_match
from muster.operators.snapshots import top_row_per_key

PAGE_KEYS = ["as_of_date", "state", "path"]
TRAINING_KEYS = ["as_of_date", "state", "training_id"]

LIST_PATH_PATTERN = r"^/trainings(?:\?page=\d+)?\z"
DETAIL_PATH_PATTERN = r"^/trainings/(\d+)\z"
ROSTER_PATH_PATTERN = r"^/trainings/(\d+)/attendees(?:/(\d+))?\z"

# Zero-based column indexes in the training list.
STATUS_CELL, TOTAL_CELL = 4, 5

# Labels to extract from an attendee's "label: value" lines.
ATTENDEE_LABELS = (
    "email",
    "role",
    "status",
    "attended",
    "date",
    "start time",
    "end time",
    "sign up date",
)

_ATTRIBUTE_VALUE_PATTERN = r"""((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
_HREF_PATTERN = html.attribute_pattern("href") + _ATTRIBUTE_VALUE_PATTERN
_TRAINING_LINK_PATTERN = rf"""{html.attribute_pattern("href")}[^"'>]*?/trainings/"""
_CANCEL_CONTROL_PATTERN = html.start_tag_pattern(
    r"[\w-]++",
    having=rf"""{html.attribute_pattern("phx-click")}cancel_registration["'\s>]""",
)
_THEAD_TFOOT_PATTERN = r"(?is)<(thead|tfoot)\b.*?(?:</\1\s*>|(?=<tbody\b))"


def catalog(pages: DataFrame) -> DataFrame:
    """Return one row per listed training and crawl, with the details and session ids from its detail page."""
    is_list = col("path").rlike(LIST_PATH_PATTERN)
    parsed = (
        pages.where(is_list | col("path").rlike(DETAIL_PATH_PATTERN))
        .withColumn("html", html.strip_non_content("html"))
        .select(
            *PAGE_KEYS,
            "page_id",
            when(is_list, _parse_training_list(col("html"))).alias("listings"),
            when(
                ~is_list & isnotnull("html"), _parse_training_details(col("html"))
            ).alias("details"),
        )
    )
    exploded = top_row_per_key(parsed, PAGE_KEYS, ["page_id"]).select(
        "*", posexplode_outer("listings").alias("row", "listing")
    )
    training_id = coalesce(
        "listing.training_id", _extract_path_id(DETAIL_PATH_PATTERN, 1)
    )
    trainings = exploded.groupBy(
        "as_of_date", "state", training_id.alias("training_id")
    ).agg(
        max_by(
            "listing", when(isnotnull("listing"), struct("page_id", -col("row")))
        ).alias("listing"),
        F.max("details").alias("details"),
    )
    return trainings.where(
        "listing IS NOT NULL AND training_id IS NOT NULL"
    ).selectExpr(
        *TRAINING_KEYS,
        "listing.training_name",
        "listing.training_status",
        "listing.listed_total",
        "details IS NOT NULL AS has_show_page",
        "details.role_id",
        "details.host_email",
        "details.quiz_link",
        "coalesce(details.schedule_ids, array()) AS schedule_ids",
    )


def find_failed_list_pages(pages: DataFrame) -> DataFrame:
    """Return the list pages whose latest fetch failed, leaving their trainings out of the catalog."""
    list_pages = pages.where(col("path").rlike(LIST_PATH_PATTERN)).select(
        *PAGE_KEYS, "page_id", isnull("html").alias("failed")
    )
    return top_row_per_key(list_pages, PAGE_KEYS, ["page_id"]).where("failed")


def parse_roster_pages(pages: DataFrame) -> DataFrame:
    """Return the latest fetch of each roster page with its keys, ``fetched`` flag and parsed ``attendees``.

    ``schedule_id`` is null for a training-level roster. Attendee sections are identified by their
    cancel-registration control, which is also the only source of the registration id.
    """
    parsed = (
        pages.where(col("path").rlike(ROSTER_PATH_PATTERN))
        .withColumn(
            "sections", _extract_attendee_sections(html.strip_non_content("html"))
        )
        .select(
            *PAGE_KEYS,
            "page_id",
            isnotnull("html").alias("fetched"),
            array_size("sections").alias("attendee_count"),
            transform("sections", _parse_attendee).alias("attendees"),
        )
    )
    return top_row_per_key(parsed, PAGE_KEYS, ["page_id"]).select(
        "as_of_date",
        "state",
        _extract_path_id(ROSTER_PATH_PATTERN, 1).alias("training_id"),
        _extract_path_id(ROSTER_PATH_PATTERN, 2).alias("schedule_id"),
        "fetched",
        "attendee_count",
        "attendees",
    )


def explode_roster_attendees(rosters: DataFrame) -> DataFrame:
    """Explode :func:`parse_roster_pages` output to one typed row per attendee, preserving any joined columns."""
    passthrough_columns = [
        name
        for name in rosters.columns
        if name not in ("fetched", "attendee_count", "attendees")
    ]
    attendees = rosters.select(
        *passthrough_columns, posexplode("attendees").alias("index", "attendee")
    )
    return attendees.select(
        *passthrough_columns,
        (col("index") + 1).alias("position"),
        read_integer("attendee.registration_id").alias("registration_id"),
        empty_as_null("attendee.email").alias("email"),
        empty_as_null("attendee.role").alias("role"),
        empty_as_null(upper("attendee.status")).alias("status"),
        empty_as_null(upper("attendee.attended")).alias("attended"),
        read_date(substring("attendee.date", 1, 10)).alias("session_date"),
        read_time("attendee.start time").alias("start_time"),
        read_time("attendee.end time").alias("end_time"),
        read_wall_clock("attendee.sign up date").alias("signup_date"),
    )


def _extract_path_id(pattern: str, group: int) -> Column:
    return empty_as_null(regexp_extract("path", pattern, group)).try_cast("bigint")


def _lookup_values_by_label(
    labels: Column, values: Column, requested_labels: Sequence[str]
) -> Column:
    """Return the value at the first occurrence of each requested label."""
    return let(
        labels,
        lambda bound_labels: array(
            *(
                get(values, array_position(bound_labels, label) - 1)
                for label in requested_labels
            )
        ),
    )


def _parse_training_list(page: Column) -> Column:
    def extract_link_and_cells(row: Column) -> Column:
        link = first_match(
            row, html.element_pattern("a", having=_TRAINING_LINK_PATTERN)
        )
        return struct(
            link.alias("link"), html.extract_contents(row, "td").alias("cells")
        )

    def extract_values(row: Column) -> Column:
        fragments = array(
            row["link"], get(row["cells"], STATUS_CELL), get(row["cells"], TOTAL_CELL)
        )
        training_id = regexp_extract(row["link"], rf"{_TRAINING_LINK_PATTERN}(\d*)", 1)
        return array_prepend(transform(fragments, html.text), training_id)

    def build_listing(values: Column) -> Column:
        return struct(
            read_integer(values[0]).alias("training_id"),
            empty_as_null(values[1]).alias("training_name"),
            empty_as_null(values[2]).alias("training_status"),
            read_integer(values[3]).alias("listed_total"),
        )

    body_rows = html.extract_contents(
        regexp_replace(page, _THEAD_TFOOT_PATTERN, ""), "tr"
    )
    return transform(
        transform(transform(body_rows, extract_link_and_cells), extract_values),
        build_listing,
    )


def _parse_training_details(page: Column) -> Column:
    def extract_reversed_matches(group: int) -> Column:
        return reverse(
            all_matches(
                page,
                rf"{html.element_pattern('dt')}(?=(?s:.*?){html.element_pattern('dd')})",
                group,
            )
        )

    def build_details(values: Column) -> Column:
        schedule_ids = all_matches(
            array_join(all_matches(page, _HREF_PATTERN, 1), " "), r"/attendees/(\d+)", 1
        )
        return struct(
            read_integer(values[0]).alias("role_id"),
            empty_as_null(values[1]).alias("host_email"),
            empty_as_null(values[2]).alias("quiz_link"),
            sort_array(
                array_distinct(array_compact(schedule_ids.try_cast("array<bigint>")))
            ).alias("schedule_ids"),
        )

    # Reverse the terms and definitions so that the last occurrence of a repeated term takes precedence.
    terms = transform(extract_reversed_matches(1), lambda term: lower(html.text(term)))
    definitions = let(
        extract_reversed_matches(2),
        lambda values: _lookup_values_by_label(
            terms, values, ["role id", "host email", "quiz link"]
        ),
    )
    return let(transform(definitions, html.text), build_details)


def _extract_attendee_sections(page: Column) -> Column:
    def with_cancel_control(section: Column) -> Column:
        return struct(
            first_match(section, _CANCEL_CONTROL_PATTERN).alias("control"),
            section.alias("content"),
        )

    sections = transform(
        html.extract_nested_contents(page, "section"), with_cancel_control
    )
    return F.filter(sections, lambda section: section["control"].isNotNull())


def _parse_attendee(section: Column) -> Column:
    def extract_values(lines: Column) -> Column:
        labels = transform(
            lines, lambda line: lower(rtrim(substring_index(line, ":", 1)))
        )
        matched_lines = _lookup_values_by_label(labels, lines, ATTENDEE_LABELS)
        return transform(
            matched_lines, lambda line: ltrim(substr(line, instr(line, ":") + 1))
        )

    def build_attendee(values: Column) -> Column:
        registration_id = regexp_extract(
            section["control"],
            html.attribute_pattern("phx-value-id") + _ATTRIBUTE_VALUE_PATTERN,
            1,
        )
        fields = (
            values[index].alias(label) for index, label in enumerate(ATTENDEE_LABELS)
        )
        return struct(registration_id.alias("registration_id"), *fields)

    paragraphs = transform(html.extract_contents(section["content"], "p"), html.text)
    reversed_lines = reverse(F.filter(paragraphs, lambda line: line.contains(":")))
    return let(let(reversed_lines, extract_values), build_attendee)
