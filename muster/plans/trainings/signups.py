"""Build signups from parsed pages, check their completeness and infer course dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    explode_outer,
    expr,
    isnull,
    lit,
    split,
    struct,
    to_date,
    when,
    zeroifnull,
)

from muster.functions.identity import PERSON_KEY, norm_email
from muster.functions.text import tidy
from muster.operators.sharing import fence
from muster.operators.small import broadcast_if_small
from muster.operators.snapshots import top_row_per_key
from muster.plans.trainings.pages import (
    TRAINING_KEYS,
    catalog,
    explode_roster_attendees,
    parse_roster_pages,
)

SIGNUP_SCHEMA = """
    as_of_date date, registration_id bigint, training_id bigint, training_name string,
    training_status string, schedule_id bigint, session_date date, start_time string, end_time string,
    role_id bigint, role string, email string, signup_date timestamp_ntz, status string, attended string,
    host_email string, quiz_link string, state string"""
SIGNUP_COLUMNS = [declaration.split()[0] for declaration in SIGNUP_SCHEMA.split(",")]


def join_expected_rosters(pages: DataFrame) -> DataFrame:
    """Expand the catalog to one row per expected roster and left join the parsed rosters.

    A scheduled training has one roster per session. An on-demand training has no sessions and uses the
    training-level roster. Without a detail page the type is unknown, so the training gets one row with no roster.
    """
    expected = (
        catalog(pages)
        .withColumn("schedule_id", explode_outer("schedule_ids"))
        .drop("schedule_ids")
    )
    rosters = parse_roster_pages(pages).withColumn("has_show_page", lit(True))
    session_key = coalesce("schedule_id", lit(-1))
    return (
        expected.withColumn("session", session_key)
        .join(
            rosters.withColumn("session", session_key).drop("schedule_id"),
            [*TRAINING_KEYS, "session", "has_show_page"],
            "left",
        )
        .drop("session")
    )


def build_signup_rows(rosters: DataFrame) -> DataFrame:
    """Return one row per attendee from :func:`join_expected_rosters`, including cancellations and duplicates."""
    return explode_roster_attendees(rosters).select(SIGNUP_COLUMNS)


def reconcile_counts(rosters: DataFrame) -> DataFrame:
    """Compare each training's listed total with its attendee count from :func:`join_expected_rosters`."""
    status = (
        when(col("rosters_expected") == 0, "no_show_page")
        .when(isnull("listed_total"), "no_total")
        .when(expr("listed_total = captured"), "match")
        .otherwise("mismatch")
    )
    return (
        rosters.groupBy(*TRAINING_KEYS, "training_name", "listed_total")
        .agg(
            zeroifnull(F.sum("attendee_count")).alias("captured"),
            count_if("has_show_page").alias("rosters_expected"),
            count_if("fetched").alias("rosters_found"),
        )
        .withColumn("status", status)
    )


def summarize_captures(signups: DataFrame) -> DataFrame:
    """Compute data quality metrics per crawl and state. Drops or nulls can indicate a page layout change."""
    return signups.groupBy("as_of_date", "state").agg(
        count("*").alias("signups"),
        count_distinct("training_id").alias("trainings"),
        count_distinct("registration_id").alias("registrations"),
        count_if(isnull("schedule_id")).alias("on_demand"),
        count_if(isnull("email")).alias("without_email"),
        count_if(isnull("signup_date")).alias("without_signup_date"),
        F.min("signup_date").alias("first_signup"),
        F.max("signup_date").alias("last_signup"),
    )


def get_current_signups(snapshot: DataFrame) -> DataFrame:
    """Deduplicate each state's latest snapshot of stored signups to one row per registration.

    Rows without a registration id are treated as duplicates only if all their columns match.
    """
    fallback_key = when(isnull("registration_id"), struct(*SIGNUP_COLUMNS))
    snapshot = snapshot.withColumn("anonymous", fallback_key)
    return top_row_per_key(
        snapshot, ["state", "registration_id", "anonymous"], SIGNUP_COLUMNS
    ).select(SIGNUP_COLUMNS)


def infer_course_dates(users: DataFrame, current_signups: DataFrame) -> DataFrame:
    """Return the date each course first appeared in a user's account, along with the actual signup time.

    ``is_floor`` marks courses present in the state's first snapshot, whose actual date may be any time earlier.
    """
    min_first_listed = F.min("first_listed").alias("first_listed")
    course_lists = (
        users.where("training <> ''")
        .withColumnRenamed("as_of_date", "first_listed")
        .groupBy(*PERSON_KEY, "training")
        .agg(min_first_listed)
    )
    exploded = course_lists.select(
        *PERSON_KEY, explode(split("training", ",")).alias("course"), "first_listed"
    )
    normalized = fence(
        exploded.withColumns({"email": norm_email("email"), "course": tidy("course")})
    )
    courses = normalized.dropna().groupBy(*PERSON_KEY, "course").agg(min_first_listed)
    signup_dates = (
        current_signups.withColumns(
            {"email": norm_email("email"), "course": col("training_name")}
        )
        .groupBy(*PERSON_KEY, "course")
        .agg(F.min("signup_date").alias("signup_date"))
    )
    first_snapshot_dates = users.groupBy("state").agg(
        F.min("as_of_date").alias("first_day")
    )
    return (
        courses.join(signup_dates, [*PERSON_KEY, "course"], "left")
        .join(broadcast_if_small(first_snapshot_dates), "state")
        .select(
            *courses.columns,
            expr("first_listed = first_day").alias("is_floor"),
            "signup_date",
            datediff("first_listed", to_date("signup_date")).alias("lag_days"),
        )
    )
