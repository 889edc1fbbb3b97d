"""Volunteer activity across source systems, as a unified event table and a funnel."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    lower,
    when,
)

from muster.functions.identity import PERSON_KEY, norm_email
from muster.functions.text import slugify
from muster.functions.times import utc_date
from muster.operators.joins import union_by_name

ATTENDING = "ATTENDING"


def build_activity_events(
    roster: DataFrame,
    board_tasks: DataFrame,
    signups: DataFrame,
    quizzes: DataFrame,
    checklists: DataFrame,
    incidents: DataFrame,
) -> DataFrame:
    """Union events from all systems into a common eight-column schema, dropping those without an email."""
    # Boards keep no stage transition history, so use the task's last modification time as the event time.
    stage_events = _to_activity_events(
        board_tasks.dropna(subset="stage"),
        concat(lit("board_stage_"), slugify("stage", "_")),
        "board",
        email="parsed_email",
        at="task_modified_at",
        ref="task_gid",
        detail="board_name || ': ' || stage",
    )
    claim_events = _to_activity_events(
        signups,
        "shift_claimed",
        "portal",
        at="claimed_at",
        ref="shift_id",
        detail="location",
        else_on="shift_date",
    )
    quiz_detail_sql = "base_key || nvl2(score, concat(': ', score, '/', score_max), '')"
    return union_by_name(
        _build_roster_join_events(roster),
        stage_events,
        claim_events,
        _to_activity_events(quizzes, "quiz_submitted", "base", detail=quiz_detail_sql),
        _to_activity_events(
            checklists,
            "checklist_submitted",
            "base",
            email="volunteer_email",
            detail="polling_place",
        ),
        _to_activity_events(
            incidents,
            "incident_reported",
            "base",
            email="volunteer_email",
            detail="category",
        ),
    )


def compute_funnel(
    roster: DataFrame,
    trainings: DataFrame,
    quizzes: DataFrame,
    checklists: DataFrame,
    incidents: DataFrame,
) -> DataFrame:
    """Count people at each funnel step (training, quiz, shift, field work) per state, system and source code."""

    def flag_step(step: str, df: DataFrame, email: Column) -> DataFrame:
        return df.select("state", email.alias("email"), lit(True).alias(step))

    steps = ["in_training", "quiz_passed", "in_field"]
    step_flags = (
        union_by_name(
            flag_step(
                "in_training",
                trainings.where(col("status") == ATTENDING),
                norm_email("email"),
            ),
            flag_step("quiz_passed", quizzes.where("score = score_max"), col("email")),
            flag_step("in_field", checklists, col("volunteer_email")),
            flag_step("in_field", incidents, col("volunteer_email")),
        )
        .groupBy(PERSON_KEY[::-1])
        .agg(*(bool_or(step).alias(step) for step in steps))
    )
    metric_conditions = {
        "active": "is_active",
        "bulk_loaded": "is_bulk_upload",
        "in_training": "in_training",
        "quiz_passed": "quiz_passed",
        "with_shift": "shift_count > 0",
        "in_field": "in_field",
        "all_steps": "in_training AND quiz_passed AND shift_count > 0 AND in_field",
    }
    return (
        roster.join(step_flags, PERSON_KEY, "left")
        .groupBy("state", "source_system", lower("source_code").alias("code"))
        .agg(
            count("*").alias("people"),
            *(
                count_if(expr(condition)).alias(name)
                for name, condition in metric_conditions.items()
            ),
        )
    )


def _build_roster_join_events(roster: DataFrame) -> DataFrame:
    """Build the event that added each person to the roster, covering all three systems in one pass."""
    source_system = col("source_system")
    return _to_activity_events(
        roster.dropna(subset="joined_at"),
        when(source_system == "portal", "portal_registered")
        .when(source_system == "board", "board_added")
        .otherwise("self_added"),
        when(source_system == "self_add", "base").otherwise(source_system),
        at="joined_at",
        ref="portal_id",
        detail="""CASE source_system
            WHEN 'portal' THEN source_code
            WHEN 'self_add' THEN 'emergency self-add form'
            ELSE concat_ws(' ', 'added to state board', '(' || source_code || ')') END""",
    )


def _to_activity_events(
    df: DataFrame,
    event_type: str | Column,
    source_system: str | Column,
    *,
    detail: str,
    email: str = "email",
    at: str = "created_at",
    ref: str = "record_id",
    else_on: str | None = None,
) -> DataFrame:
    return df.dropna(subset=email).select(
        "state",
        col(email).alias("email"),
        lit(event_type).alias("event_type"),
        col(at).alias("event_at"),
        (coalesce(utc_date(at), else_on) if else_on else utc_date(at)).alias(
            "event_date"
        ),
        lit(source_system).alias("source_system"),
        col(ref).cast("string").alias("source_ref"),
        expr(detail).alias("detail"),
    )
