"""Track each board's custom fields by day. Fields that change type or stay empty are unreliable contact sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    explode,
    from_json,
    lit,
    lower,
    posexplode,
    transform,
    when,
)

from muster.functions import json_text as json
from muster.functions.binding import let
from muster.functions.text import Text, tidy
from muster.operators.snapshots import build_snapshot_calendar, top_row_per_key
from muster.plans.boards.captures import BOARD_DAY_KEY, CUSTOM_FIELDS_SCHEMA


def build_field_catalog(structures: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return one row per board, day and custom field with its definition, previous type and populated task count."""
    fields = _extract_field_definitions(structures)
    previous_fields = top_row_per_key(
        fields, [*BOARD_DAY_KEY, "field_name"], [-col("position")]
    ).selectExpr(
        "as_of_date AS previous_date",
        "project_gid",
        "field_name",
        "field_type AS previous_type",
        "true AS was_there",
    )
    return (
        fields.join(build_snapshot_calendar(structures, ["project_gid"]), BOARD_DAY_KEY)
        .join(previous_fields, ["previous_date", "project_gid", "field_name"], "left")
        .withColumn("name_key", _normalize_field_name("field_name"))
        .join(
            tasks.groupBy(BOARD_DAY_KEY).agg(count("*").alias("tasks")),
            BOARD_DAY_KEY,
            "left",
        )
        .join(_fill_counts(tasks), [*BOARD_DAY_KEY, "name_key"], "left")
        .selectExpr(
            *fields.columns,
            "previous_type",
            "was_there IS TRUE AND field_type IS DISTINCT FROM previous_type AS type_changed",
            "zeroifnull(tasks) AS tasks",
            "zeroifnull(tasks_filled) AS tasks_filled",
        )
    )


def _extract_field_definitions(structures: DataFrame) -> DataFrame:
    def get_member(json_column: str, name: str) -> Column:
        return json.get_member(json.members(json_column), lit(name))

    settings = let(json.parse("custom_field_settings_json"), json.items)
    field = col("field")
    return (
        structures.select(
            *BOARD_DAY_KEY, posexplode(settings).alias("index", "setting")
        )
        .withColumn("field", get_member("setting", "custom_field"))
        .select(
            *BOARD_DAY_KEY,
            (col("index") + 1).alias("position"),
            let(get_member("field", "name"), json.text).alias("field_name"),
            let(get_member("field", "type"), json.text).alias("field_type"),
            when(json.kind(field) == "object", json.text(field))
            .otherwise("{}")
            .alias("definition_json"),
        )
    )


def _fill_counts(tasks: DataFrame) -> DataFrame:
    """Count tasks with a non-blank value per board, day and field name, using a task's first field of that name."""

    def is_first_and_populated(name: Column, index: Column) -> Column:
        is_first = array_position("names", name) == index + 1
        return is_first & tidy(col("fields")[index]["display_value"]).isNotNull()

    return (
        tasks.withColumn(
            "fields", from_json("custom_fields_json", CUSTOM_FIELDS_SCHEMA)
        )
        .withColumn("names", transform("fields.name", _normalize_field_name))
        .select(
            *BOARD_DAY_KEY,
            explode(F.filter("names", is_first_and_populated)).alias("name_key"),
        )
        .groupBy(*BOARD_DAY_KEY, "name_key")
        .agg(count("*").alias("tasks_filled"))
    )


def _normalize_field_name(name: Text) -> Column:
    return lower(tidy(name))
