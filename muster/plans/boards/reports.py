"""Change detection and data quality reports for boards and their tasks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    isnull,
    lag,
    lit,
    map_from_entries,
    map_zip_with,
    sort_array,
    struct,
    transform,
    when,
)

from muster.functions.contacts import mask_emails, mask_name, mask_phone
from muster.plans.boards.captures import BOARD_DAY_KEY, TASK_KEY

CONTACT_COLUMNS = [
    "parsed_email",
    "email_source",
    "parsed_phone",
    "phone_source",
    "notes_residual",
]
PROFILED_COLUMNS = [
    "stage",
    "stage_order",
    "email_source",
    "phone_source",
    "source_tags",
    "notes_had_email",
]


def detect_stage_transitions(tasks: DataFrame) -> DataFrame:
    """Return one row per task stage transition, with the days spent in the previous stage."""
    task_window = Window.partitionBy("task_gid", "project_gid").orderBy("as_of_date")
    stage_entries = tasks.withColumns(
        {
            "previous_date": lag("as_of_date").over(task_window),
            "from_stage": lag("stage").over(task_window),
        }
    ).where("previous_date IS NULL OR from_stage IS DISTINCT FROM stage")

    # Only rows where a task enters a stage remain, so lag() now returns its entry into the previous stage.
    stage_delta = col("stage_order") - lag("stage_order").over(task_window)
    return stage_entries.select(
        "project_gid",
        "task_gid",
        "as_of_date",
        "previous_date",
        "from_stage",
        col("stage").alias("to_stage"),
        datediff("as_of_date", lag("as_of_date").over(task_window)).alias(
            "days_in_stage"
        ),
        when(stage_delta > 0, "forward")
        .when(stage_delta < 0, "backward")
        .otherwise("unranked")
        .alias("direction"),
    ).dropna(subset="previous_date")


def compute_capture_coverage(captures: DataFrame, tasks: DataFrame) -> DataFrame:
    """Report contact completeness and unregistered stages per capture. The roster excludes tasks without an email."""
    counts = tasks.groupBy(BOARD_DAY_KEY).agg(
        count("*").alias("tasks"),
        count("parsed_email").alias("with_email"),
        count_if(isnull("parsed_email")).alias("without_email"),
        count_distinct("parsed_email").alias("distinct_emails"),
        count("parsed_phone").alias("with_phone"),
        count("notes_residual").alias("with_residual"),
        count_if(isnull("stage_order")).alias("unranked_tasks"),
        sort_array(collect_set(when(isnull("stage_order"), col("stage")))).alias(
            "unranked_stages"
        ),
    )
    return (
        captures.select(*BOARD_DAY_KEY, "state")
        .join(counts, BOARD_DAY_KEY, "left")
        .fillna(0)
        .withColumn("unranked_stages", coalesce("unranked_stages", array()))
    )


def profile_values(tasks: DataFrame) -> DataFrame:
    """Compute value counts per capture for each of the ``PROFILED_COLUMNS``."""
    return (
        tasks.select(
            *BOARD_DAY_KEY, *(col(name).cast("string") for name in PROFILED_COLUMNS)
        )
        .unpivot(BOARD_DAY_KEY, PROFILED_COLUMNS, "column_name", "value")
        .groupBy(*BOARD_DAY_KEY, "column_name", "value")
        .agg(count("*").alias("tasks"))
    )


def mask_task_pii(tasks: DataFrame) -> DataFrame:
    """Mask PII in tasks while preserving its format, so that parsing can be verified from logs."""
    masks = {
        "task_name": mask_name,
        "assignee_name": mask_name,
        "parsed_email": mask_emails,
        "assignee_email": mask_emails,
        "notes_residual": mask_emails,
        "parsed_phone": mask_phone,
    }
    return tasks.select(
        *TASK_KEY,
        "state",
        "stage",
        *(mask(name).alias(name) for name, mask in masks.items())
    )


def detect_structure_changes(structures: DataFrame) -> DataFrame:
    """Diff each board's sections, custom fields, name and archived flag against its previous snapshot."""
    board_window = Window.partitionBy("project_gid").orderBy("as_of_date")
    value_pairs = map_zip_with(
        "before",
        "facets",
        lambda _, old, new: struct(old.alias("old"), new.alias("new")),
    )
    kind = col("facet.kind")
    change_type = (
        when(isnull("pair.old"), concat(kind, lit("_added")))
        .when(isnull("pair.new"), concat(kind, lit("_removed")))
        .when(kind == "archived", "archived_changed")
        .otherwise(concat(kind, lit("_renamed")))
    )
    return (
        structures.withColumn("facets", _build_structure_map())
        .withColumn("before", lag("facets").over(board_window))
        .select(
            "project_gid", "as_of_date", explode(value_pairs).alias("facet", "pair")
        )
        .where("pair.old IS DISTINCT FROM pair.new")
        .select(
            "project_gid",
            "as_of_date",
            change_type.alias("change"),
            "facet.item",
            col("pair.old.text").alias("old_value"),
            col("pair.new.text").alias("new_value"),
        )
    )


def _build_structure_map() -> Column:
    """Build a map from (kind, item) to text for all board attributes that are compared between snapshots."""

    def build_entry(kind: str, item: Column, text: Column) -> Column:
        key = struct(lit(kind).alias("kind"), item.alias("item"))
        return struct(key.alias("key"), struct(text.alias("text")).alias("value"))

    def is_first_occurrence(section: Column, index: Column) -> Column:
        return array_position("sections.gid", section["gid"]) == index + 1

    project_gid = col("project_gid")
    entries = concat(
        array(
            build_entry("board", project_gid, col("project_name")),
            build_entry("archived", project_gid, expr("string(archived)")),
        ),
        transform(
            F.filter("sections", is_first_occurrence),
            lambda s: build_entry("section", s["gid"], s["name"]),
        ),
        transform(
            array_distinct("custom_field_names"),
            lambda name: build_entry("field", name, name),
        ),
    )
    return map_from_entries(entries)
