"""Event signup rosters and session summaries for hosts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    lit,
    lower,
    transform,
    try_to_timestamp,
)

from muster.functions import json_text as json
from muster.functions.binding import let
from muster.functions.text import empty_as_null, trim
from muster.functions.times import office_label
from muster.operators.numbering import number_rows

CANCELLED = "CANCELLED"
TOTAL = "TOTAL"

ROSTER_COLUMNS = [
    "session_et",
    "timeslot_id",
    "status",
    "first_name",
    "last_name",
    "email",
    "phone",
    "zip",
    "organization",
    "web_referrer",
    "signed_up_et",
]
ROSTER_ORDER = ["utc_start_date", "last_name", "first_name", "signup_id"]


def get_form_answer(question: str) -> Column:
    """Return the text of the first signup form answer whose field name exactly matches ``question``."""
    answers = transform(
        let(json.parse("custom_field_values"), json.items), json.members
    )
    matching_answers = F.filter(
        answers,
        lambda answer: json.get_member(answer, lit("custom_field_name"))
        == json.from_string(lit(question)),
    )
    return let(
        json.get_member(get(matching_answers, 0), lit("text_value")), json.scalar_text
    )


def build_roster_rows(signups: DataFrame) -> DataFrame:
    """Return one row per signup, preferring current profile values over those entered at signup."""
    return signups.select(
        "event_id",
        "signup_id",
        "utc_start_date",
        office_label("utc_start_date").alias("session_et"),
        "timeslot_id",
        "status",
        coalesce("user__given_name", "given_name_at_signup").alias("first_name"),
        coalesce("user__family_name", "family_name_at_signup").alias("last_name"),
        lower(trim(coalesce("user__email_address", "email_at_signup"))).alias("email"),
        coalesce("user__phone_number", "phone_number_at_signup").alias("phone"),
        coalesce("user__postal_code", "postal_code_at_signup").alias("zip"),
        get_form_answer("Organization").alias("organization"),
        col("referrer__url").alias("web_referrer"),
        office_label("utc_created_date").alias("signed_up_et"),
    )


def number_roster_rows(roster_rows: DataFrame) -> DataFrame:
    """Number the rows from :func:`build_roster_rows` within each event, ordered by session and name."""
    numbered = number_rows(roster_rows, ROSTER_ORDER, within=["event_id"])
    return numbered.select("event_id", "signup_id", "row_no", *ROSTER_COLUMNS)


def summarize_sessions(roster_rows: DataFrame) -> DataFrame:
    """Count signups, cancellations and distinct people from :func:`build_roster_rows`, per session and per event."""
    is_cancelled = col("status").eqNullSafe(CANCELLED)
    return (
        roster_rows.withColumn("session_et", explode(array("session_et", lit(TOTAL))))
        .groupBy("event_id", "session_et")
        .agg(
            count("*").alias("signups"),
            count_if(is_cancelled).alias("cancelled"),
            count_if(~is_cancelled).alias("active"),
            count_distinct(empty_as_null("email")).alias("people"),
        )
    )


def session_sort_order() -> list[Column]:
    """Return sort keys that order sessions chronologically, with the total last.

    Labels are parsed as timestamps because AM/PM strings do not sort in time order.
    """
    label = col("session_et")
    return [
        label.eqNullSafe(TOTAL),
        try_to_timestamp(label, lit("yyyy-MM-dd hh:mm a")),
        label,
    ]
