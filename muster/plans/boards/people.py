"""Build current and historical views of the people on volunteer boards, and match them to portal users."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    count,
    expr,
    inline,
    lit,
    lower,
    sort_array,
    struct,
    when,
)

from muster.functions.identity import PERSON_KEY, family_name, given_name, norm_email
from muster.functions.text import Text, empty_as_null, collapse_whitespace, tidy
from muster.operators.joins import lookup_join, salted_lookup_join, union_by_name
from muster.operators.sharing import fence
from muster.operators.snapshots import top_row_per_key
from muster.plans.boards.captures import Boards, with_project_names

_RECENCY_COLUMNS = ["as_of_date", "task_modified_at", "task_gid"]
_DETAIL_COLUMNS = [
    "project_gid",
    "task_name",
    "parsed_phone",
    "source_tags",
    "task_created_at",
]


def get_current_tasks(boards: Boards) -> DataFrame:
    """Return the flattened tasks from each board's latest non-empty capture, deduplicated across boards."""
    return _deduplicate_daily_tasks(boards.current().task_copies())


def get_current_board(boards: Boards) -> DataFrame:
    """Return the rows of :func:`get_current_tasks` with roster column names, e.g. ``task_name`` as ``full_name``."""
    boards = boards.current().held()
    return with_project_names(
        _deduplicate_daily_tasks(boards.task_copies()), boards.structures()
    ).select(
        "state",
        col("parsed_email").alias("email"),
        col("parsed_email").alias("email_raw"),
        col("parsed_phone").alias("phone"),
        col("task_name").alias("full_name"),
        given_name("task_name").alias("first_name"),
        family_name("task_name").alias("last_name"),
        "stage",
        "stage_order",
        "source_tags",
        "notes_had_email",
        "email_source",
        "phone_source",
        col("completed").alias("task_completed"),
        "due_on",
        col("task_created_at").alias("added_to_board_at"),
        col("task_modified_at").alias("board_modified_at"),
        col("assignee_name").alias("staff_assignee"),
        "board_name",
        "project_gid",
        "project_name",
        "task_gid",
        "permalink_url",
        "as_of_date",
    )


def get_tracked_people_with_status(boards: Boards) -> DataFrame:
    """Return one row per person who ever had a task with an email. Deleting the task only marks them inactive."""
    observations = fence(_get_person_observations(boards))
    latest_board_dates = observations.groupBy("project_gid").agg(
        F.max("as_of_date").alias("board_date")
    )
    people = _get_latest_observations(observations)
    *detail_columns, first_seen, last_seen = people.drop("project_gid").columns
    return salted_lookup_join(
        people, latest_board_dates, ["project_gid"], spread_by="email"
    ).select(
        *detail_columns,
        expr("last_seen_date = board_date").alias("is_active"),
        first_seen,
        last_seen,
    )


def get_tracked_people(boards: Boards) -> DataFrame:
    """Return the same people as :func:`get_tracked_people_with_status`, skipping the join for ``is_active``."""
    return _get_latest_observations(_get_person_observations(boards))


def compute_portal_overlap(
    tasks: DataFrame, latest_users: DataFrame, latest_claims: DataFrame
) -> DataFrame:
    """Count each board's current ``tasks`` that match portal records, by email and by name.

    All match types share one join key schema, so a single join covers them. Task counts are pre-aggregated
    by match key, which reduces a shared email or a common name to a single row before the join.
    """

    def explode_match_keys(**values: Column) -> Column:
        def build_match_key(match_type: str, value: Column) -> Column:
            scope = lit("") if match_type == "email_in_any_state" else col("state")
            return struct(
                lit(match_type).alias("test"), scope.alias("area"), value.alias("value")
            )

        return inline(
            array(
                *(
                    build_match_key(match_type, value)
                    for match_type, value in values.items()
                )
            )
        )

    join_keys = ["value", "test", "area"]
    email = norm_email("email")
    task_email = col("parsed_email")
    portal_keys = union_by_name(
        latest_users.select(
            explode_match_keys(
                email_in_state=email,
                email_in_any_state=email,
                name_in_state=_normalized_portal_name(),
            )
        ),
        latest_claims.select(explode_match_keys(with_claim=email)),
    )
    task_keys = explode_match_keys(
        email_in_state=task_email,
        email_in_any_state=task_email,
        with_claim=task_email,
        name_in_state=_normalize_name("task_name"),
    )
    match_results = (
        tasks.select("project_gid", "state", task_keys)
        .groupBy("project_gid", "state", *join_keys)
        .count()
        .join(
            portal_keys.select(join_keys).distinct().withColumn("known", lit(True)),
            join_keys,
            "left",
        )
    )

    def count_tasks(match_type: str, condition: str = "known") -> Column:
        return F.sum(
            when((col("test") == match_type) & expr(condition), col("count")).otherwise(
                0
            )
        )

    return match_results.groupBy("project_gid", "state").agg(
        count_tasks("email_in_state", "true").alias("tasks"),
        count_tasks("email_in_state", "value IS NOT NULL").alias("with_email"),
        count_tasks("email_in_state").alias("email_in_state"),
        count_tasks("email_in_any_state").alias("email_in_any_state"),
        count_tasks("email_in_any_state", "value IS NOT NULL AND known IS NULL").alias(
            "email_unknown"
        ),
        count_tasks("with_claim").alias("with_claim"),
        count_tasks("name_in_state").alias("name_in_state"),
    )


def suggest_emails(tasks: DataFrame, latest_users: DataFrame) -> DataFrame:
    """Suggest an email for each task that lacks one, when exactly one portal user matches on name and state.

    Suggestions are for staff review and must not be used as keys. Ambiguous matches (``namesakes`` > 1) get none.
    """
    portal_users = fence(
        latest_users.select(
            "state",
            _normalized_portal_name().alias("name"),
            norm_email("email").alias("email"),
        )
    )
    name_lookup = portal_users.dropna().distinct().groupBy("name", "state")
    name_lookup = name_lookup.agg(
        count("*").alias("namesakes"), F.min("email").alias("email")
    )
    tasks_without_email = tasks.where("parsed_email IS NULL").withColumn(
        "name", _normalize_name("task_name")
    )
    return lookup_join(tasks_without_email, name_lookup, ["name", "state"]).selectExpr(
        "project_gid",
        "task_gid",
        "state",
        "task_name AS full_name",
        "zeroifnull(namesakes) AS namesakes",
        "if(namesakes = 1, email, NULL) AS suggested_email",
    )


def _get_person_observations(boards: Boards) -> DataFrame:
    tasks = boards.task_copies().withColumn(
        "source_tags", empty_as_null(lower("source_tags"))
    )
    tasks = fence(
        tasks.select(
            "state",
            col("parsed_email").alias("email"),
            *_RECENCY_COLUMNS,
            *_DETAIL_COLUMNS,
        )
    )
    return _deduplicate_daily_tasks(tasks.dropna(subset="email"))


def _get_latest_observations(observations: DataFrame) -> DataFrame:
    people = observations.groupBy("email", "state").agg(
        F.max(struct(*_RECENCY_COLUMNS, *_DETAIL_COLUMNS)).alias("newest"),
        F.min("as_of_date").alias("first_seen_date"),
        sort_array(collect_set("source_tags")).alias("source_codes_ever"),
    )
    return people.select(
        *PERSON_KEY,
        "newest.project_gid",
        given_name("newest.task_name").alias("first_name"),
        family_name("newest.task_name").alias("last_name"),
        col("newest.parsed_phone").alias("phone"),
        col("newest.source_tags").alias("source_code"),
        "source_codes_ever",
        col("newest.task_created_at").alias("joined_at"),
        "first_seen_date",
        col("newest.as_of_date").alias("last_seen_date"),
    )


def _normalize_name(name: Text) -> Column:
    return lower(collapse_whitespace(name))


def _normalized_portal_name() -> Column:
    return _normalize_name(concat(tidy("first_name"), lit(" "), tidy("last_name")))


def _deduplicate_daily_tasks(tasks: DataFrame) -> DataFrame:
    return top_row_per_key(
        tasks, ["as_of_date", "task_gid"], ["task_modified_at", "project_gid"]
    )
