"""Flatten raw JSON board captures into daily task and structure snapshots."""

from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from functools import lru_cache, reduce
from threading import Lock

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    from_json,
    get,
    isnotnull,
    lit,
    lower,
    nullif,
    size,
    sort_array,
    when,
)

from muster.functions import contacts
from muster.functions.identity import norm_email, norm_phone
from muster.functions.json_text import declared
from muster.functions.reading import read_date, read_integer, read_timestamp
from muster.functions.text import empty_as_null, tidy, trim
from muster.operators.joins import union_by_name
from muster.operators.small import (
    broadcast_if_small,
    materialize_if_small,
    filter_by_keys,
)
from muster.operators.snapshots import top_row_per_key, deduplicate_by_key
from muster.sources.inputs import Inputs

BOARD_DAY_KEY = ["as_of_date", "project_gid"]
TASK_KEY = [*BOARD_DAY_KEY, "task_gid"]
VOLUNTEER_KIND = "volunteer_pipeline"

# Timestamps, dates and numbers are declared as strings so that one malformed field does not affect the others.
TASK_SCHEMA = """
    name string, notes string, completed boolean, completed_at string, created_at string,
    modified_at string, due_on string, start_on string, num_subtasks string, permalink_url string,
    assignee struct<name: string, email: string>, tags array<struct<name: string>>,
    memberships array<struct<project: struct<gid: string>, section: struct<gid: string, name: string>>>,
    custom_fields string"""
CUSTOM_FIELDS_SCHEMA = "array<struct<name: string, display_value: string>>"
PROJECT_SCHEMA = """
    name string, notes string, archived boolean, created_at string, modified_at string,
    owner struct<name: string>, team struct<name: string>, sections array<struct<gid: string, name: string>>,
    custom_field_settings array<struct<custom_field: struct<name: string>>>"""

_expressions_lock = Lock()


def volunteer_boards(registry: DataFrame) -> DataFrame:
    """Return the enabled boards whose tasks represent volunteers rather than goals or to-do items."""
    return registry.where(col("enabled") & (col("project_kind") == VOLUNTEER_KIND))


@dataclass(frozen=True)
class Boards(ABC):
    """A selection of daily board snapshots. ``kept`` has one row per board and day, with its registry columns."""

    kept: DataFrame

    @abstractmethod
    def task_copies(self) -> DataFrame:
        """Return the flattened tasks, which may include duplicates from retried requests."""

    @abstractmethod
    def structures(self) -> DataFrame:
        """Return one row of board metadata per board and day, where it was captured."""

    def tasks(self) -> DataFrame:
        """Return one flattened row per task, board and day."""
        return deduplicate_by_key(self.task_copies(), TASK_KEY)

    def held(self) -> "Boards":
        """Return the same boards with ``kept`` materialized for reuse, if it is small enough."""
        return replace(self, kept=materialize_if_small(self.kept))

    def where(self, condition: Column) -> "Boards":
        return replace(self, kept=self.kept.where(condition))

    def current(self) -> "Boards":
        """Keep only each board's latest snapshot that has tasks."""
        return replace(
            self,
            kept=top_row_per_key(
                self.kept.where("has_tasks"), ["project_gid"], ["as_of_date"]
            ),
        )


@dataclass(frozen=True)
class RawBoards(Boards):
    """Boards parsed from raw objects, using only the latest capture per board and day."""

    objects: DataFrame

    @classmethod
    def of(
        cls, registry: DataFrame, objects: DataFrame, *aggregations: Column
    ) -> Boards:
        """Load the registered boards. Any ``aggregations`` over a capture's objects become extra columns of ``kept``."""
        has_tasks = bool_or(col("resource_type") == "task").alias("has_tasks")
        captures = objects.groupBy(*BOARD_DAY_KEY, "captured_at").agg(
            has_tasks, *aggregations
        )
        latest_captures = top_row_per_key(captures, BOARD_DAY_KEY, ["captured_at"])
        return cls(
            latest_captures.join(
                registry.withColumnRenamed("name", "board_name"), "project_gid"
            ),
            objects,
        )

    def task_copies(self) -> DataFrame:
        tasks = self.objects.where("resource_type = 'task'").withColumnRenamed(
            "gid", "task_gid"
        )
        return _flatten_tasks(filter_by_keys(tasks, self.kept, prune_on="as_of_date"))

    def structures(self) -> DataFrame:
        projects = self.objects.where("resource_type = 'project' AND gid = project_gid")
        return deduplicate_by_key(
            _flatten_projects(
                filter_by_keys(projects, self.kept, prune_on="as_of_date")
            ),
            BOARD_DAY_KEY,
        )


@dataclass(frozen=True)
class MaterializedBoards(Boards):
    """Boards read from the deduplicated tables written by the capture job."""

    stored_tasks: DataFrame
    stored_structures: DataFrame

    @classmethod
    def of(cls, registry: DataFrame, inputs: Inputs) -> Boards:
        tasks = inputs.index_of("board_tasks")
        structures = inputs.index_of("board_structures")
        snapshot_keys = union_by_name(
            tasks.select(*BOARD_DAY_KEY, lit(1).alias("task")),
            structures.select(BOARD_DAY_KEY),
        )
        board_days = snapshot_keys.groupBy(BOARD_DAY_KEY).agg(
            (count("task") > 0).alias("has_tasks")
        )
        boards = registry.selectExpr("project_gid", "state", "name AS board_name")
        return cls(
            board_days.join(boards, "project_gid"),
            inputs.board_tasks,
            inputs.board_structures,
        )

    def task_copies(self) -> DataFrame:
        return filter_by_keys(
            self.stored_tasks.drop("state", "project_name"),
            self.kept,
            prune_on="as_of_date",
        )

    def tasks(self) -> DataFrame:
        return self.task_copies()

    def structures(self) -> DataFrame:
        return filter_by_keys(
            self.stored_structures,
            self.kept.select(BOARD_DAY_KEY),
            prune_on="as_of_date",
        )


def load_boards(inputs: Inputs, registry: DataFrame) -> Boards:
    """Load the boards in ``registry`` from the materialized tables if available, otherwise from raw captures."""
    if inputs.has("board_tasks") and inputs.has("board_structures"):
        return MaterializedBoards.of(registry, inputs)
    return RawBoards.of(registry, inputs.board_captures)


def with_project_names(tasks: DataFrame, structures: DataFrame) -> DataFrame:
    """Add each task's project name as of the snapshot date."""
    return tasks.join(
        broadcast_if_small(structures.select(*BOARD_DAY_KEY, "project_name")),
        BOARD_DAY_KEY,
        "left",
    )


def _flatten_tasks(raw_tasks: DataFrame) -> DataFrame:
    """Parse task objects, extracting stage and contact details according to each board's registry settings."""
    with _expressions_lock:
        steps, columns = _build_task_expressions(raw_tasks.sparkSession.sparkContext)
    return reduce(lambda df, step: df.withColumns(step), steps, raw_tasks).select(
        *columns
    )


@lru_cache(maxsize=1)
def _build_task_expressions(
    _: SparkContext,
) -> tuple[list[dict[str, Column]], list[Column | str]]:
    """Build the intermediate ``withColumns`` steps and the output columns for flattening tasks.

    Cached per application because building them takes thousands of JVM calls and several views need them.
    """
    # A task can be on several boards, in a different section of each.
    board_memberships = F.filter(
        "task.memberships",
        lambda member: member["project"]["gid"] == col("project_gid"),
    )
    custom_fields = when(
        col("task.custom_fields").startswith("["), col("task.custom_fields")
    ).otherwise("[]")
    email, notes_without_email = contacts.split_email(col("task.notes"))
    phone, residual_notes = contacts.split_phone("notes_without_email")
    steps = [
        {"task": declared("payload", TASK_SCHEMA)},
        {
            "section": get(board_memberships, 0)["section"],
            "custom_fields": from_json(
                nullif(custom_fields, lit("[]")), CUSTOM_FIELDS_SCHEMA
            ),
            "notes_without_email": notes_without_email,
        },
        {
            "field_email": norm_email(_custom_field_value("email_field_name")),
            "field_phone": norm_phone(_custom_field_value("phone_field_name")),
            "noted_email": when(col("email_from_notes"), lower(email)),
            "noted_phone": when(col("phone_from_notes"), norm_phone(phone)),
        },
    ]
    return steps, [
        *TASK_KEY,
        "state",
        "board_name",
        tidy("task.name").alias("task_name"),
        col("section.name").alias("stage"),
        col("section.gid").alias("stage_gid"),
        expr("nullifzero(array_position(stage_order, section.name)) - 1").alias(
            "stage_order"
        ),
        concat_ws(", ", sort_array(array_remove("task.tags.name", ""))).alias(
            "source_tags"
        ),
        coalesce("field_email", "noted_email").alias("parsed_email"),
        _contact_source("field_email", "noted_email").alias("email_source"),
        isnotnull(coalesce("field_email", "noted_email")).alias("notes_had_email"),
        coalesce("field_phone", "noted_phone").alias("parsed_phone"),
        _contact_source("field_phone", "noted_phone").alias("phone_source"),
        tidy(residual_notes).alias("notes_residual"),
        col("task.assignee.name").alias("assignee_name"),
        norm_email("task.assignee.email").alias("assignee_email"),
        expr("task.completed IS TRUE").alias("completed"),
        read_timestamp("task.completed_at").alias("completed_at"),
        read_date("task.due_on").alias("due_on"),
        read_date("task.start_on").alias("start_on"),
        read_integer("task.num_subtasks").alias("num_subtasks"),
        read_timestamp("task.created_at").alias("task_created_at"),
        read_timestamp("task.modified_at").alias("task_modified_at"),
        custom_fields.alias("custom_fields_json"),
        "task.permalink_url",
    ]


def _flatten_projects(raw_projects: DataFrame) -> DataFrame:
    def get_array_or_empty(field_path: str) -> Column:
        return coalesce(f"project.{field_path}", array())

    return raw_projects.withColumn(
        "project", declared("payload", PROJECT_SCHEMA)
    ).select(
        *BOARD_DAY_KEY,
        col("project.name").alias("project_name"),
        "state",
        "workspace_gid",
        col("project.team.name").alias("team_name"),
        col("project.owner.name").alias("owner_name"),
        expr("project.archived IS TRUE").alias("archived"),
        read_timestamp("project.created_at").alias("project_created_at"),
        read_timestamp("project.modified_at").alias("project_modified_at"),
        tidy("project.notes").alias("project_notes"),
        get_array_or_empty("sections").alias("sections"),
        F.filter(get_array_or_empty("sections.name"), lambda name: name != "").alias(
            "section_names"
        ),
        array_compact(
            get_array_or_empty("custom_field_settings.custom_field.name")
        ).alias("custom_field_names"),
        size(get_array_or_empty("custom_field_settings"))
        .cast("bigint")
        .alias("n_custom_fields"),
        declared("payload", "custom_field_settings string").custom_field_settings.alias(
            "custom_field_settings_json"
        ),
    )


def _custom_field_value(name_column: str) -> Column:
    target_name = lower(trim(empty_as_null(name_column)))
    return get(
        F.filter(
            "custom_fields", lambda field: lower(trim(field["name"])) == target_name
        ),
        0,
    )["display_value"]


def _contact_source(field_column: str, notes_column: str) -> Column:
    return when(isnotnull(field_column), "custom_field").when(
        isnotnull(notes_column), "notes"
    )
