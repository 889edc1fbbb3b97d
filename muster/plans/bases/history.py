"""Views over the raw payloads of every capture: latest record versions, change history and schema drift.

These views need no schema, so they also cover the fields, tables and disabled bases that the canonical
views exclude. A record's ``state`` always comes from the registry, never from user input.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnull,
    lag,
    map_filter,
    struct,
    transform,
    when,
)

from muster.functions import json_text as json
from muster.functions.text import identifier
from muster.operators.small import broadcast_if_small
from muster.operators.snapshots import top_row_per_key

RECORD_KEY = ["base_id", "table_name", "record_id"]


def get_table_dates(registry: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return every table name with records in a registered base, along with its table key's ``latest_date``."""
    window = Window.partitionBy("base_id", "table_key")
    return (
        records_df.dropna(subset="table_name")
        .groupBy("base_id", "table_name")
        .agg(F.max("as_of_date").alias("latest_date"))
        .withColumn("table_key", identifier("table_name"))
        .withColumn("latest_date", F.max("latest_date").over(window))
        .join(
            registry.selectExpr(
                "base_id", "state", "base_type", "name AS base_name", "base_key"
            ),
            "base_id",
        )
    )


def latest_records(
    registry: DataFrame, records_df: DataFrame, index: DataFrame
) -> DataFrame:
    """Return the latest payload of every captured record. Deleted records remain, with ``is_in_latest_run`` false."""
    keyed_df = _join_table_dates(registry, records_df, index)
    latest_df = top_row_per_key(
        keyed_df,
        ["base_id", "table_key", "record_id"],
        ["as_of_date", "synced_at", "table_name"],
    )
    return latest_df.selectExpr(
        "state",
        "base_type",
        "base_name",
        "base_key",
        "base_id",
        "table_name",
        "table_key",
        "record_id",
        "created_time AS created_at",
        "fields",
        "as_of_date",
        "synced_at",
        "as_of_date = latest_date AS is_in_latest_run",
    )


def deduplicate_daily_records(registry: DataFrame, records_df: DataFrame) -> DataFrame:
    """Keep the latest row per record and day, with the number of ``copies`` left by reruns."""
    key_cols = ["as_of_date", "base_key", "table_key", "record_id"]
    return (
        _join_table_dates(registry, records_df, records_df)
        .groupBy(key_cols[::-1])
        .agg(
            F.max(
                struct("synced_at", "table_name", "state", "created_time", "fields")
            ).alias("newest"),
            count("*").alias("copies"),
        )
        .select(
            *key_cols,
            "newest.state",
            "newest.created_time",
            "newest.synced_at",
            "newest.fields",
            "copies"
        )
    )


def extract_field_values(latest_df: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Extract the named fields from :func:`latest_records` output, one row each. Arrays and objects yield null."""
    requested_fields = map_filter(
        json.parse_members("fields"), lambda key, _: json.name(key).isin(*field_names)
    )
    return (
        latest_df.withColumn("answers", requested_fields)
        .withColumn("field_name", explode(json.names("answers")))
        .withColumn("value", json.get_member("answers", col("field_name")))
        .withColumn("value", json.scalar_text(col("value")))
        .select(
            "state",
            "base_key",
            "table_key",
            "record_id",
            "field_name",
            "value",
            "is_in_latest_run",
        )
    )


def profile_fields(registry: DataFrame, records_df: DataFrame) -> DataFrame:
    """Profile each payload field: dates first and last seen, record count, JSON types and presence in the schema."""
    key_cols = ["base_id", "table_name", "field_name"]
    # Most captures repeat a record unchanged, so each distinct payload is parsed only once.
    payloads_df = records_df.groupBy(*RECORD_KEY, "fields").agg(
        F.min("as_of_date").alias("first_seen"), F.max("as_of_date").alias("last_seen")
    )
    observed_types = array(
        *(
            when(bool_or(col("kind") == json_type), json_type)
            for json_type in json.JSON_TYPES
        )
    )
    profile_df = (
        payloads_df.select("*", explode(json.parse_members("fields")))
        .dropna(subset="value")
        .withColumns({"field_name": json.name("key"), "kind": json.kind(col("value"))})
        .groupBy(key_cols)
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            count_distinct("record_id").alias("records"),
            array_compact(observed_types).alias("json_kinds"),
        )
    )
    in_schema = expr(
        "exists(table_schemas, t -> t.name = table_name AND array_contains(t.fields.name, field_name)) IS TRUE"
    )
    return profile_df.join(
        broadcast_if_small(registry.select("base_id", "base_key", "table_schemas")),
        "base_id",
    ).select("base_key", *profile_df.columns[1:], in_schema.alias("in_schema"))


def detect_field_changes(records_df: DataFrame) -> DataFrame:
    """Return one row per field that changed between consecutive captures of a record."""
    # Deduplicate first so that the window has one row per run. Unchanged payloads are not parsed.
    window = Window.partitionBy(RECORD_KEY[::-1]).orderBy("synced_at")
    changed_df = (
        records_df.select(*RECORD_KEY, "synced_at", "fields")
        .distinct()
        .withColumns(
            {
                "previous_synced_at": lag("synced_at").over(window),
                "before": lag("fields").over(window),
            }
        )
        .where("previous_synced_at IS NOT NULL AND before IS DISTINCT FROM fields")
        .withColumns(
            {"old": json.parse_members("before"), "new": json.parse_members("fields")}
        )
    )
    changed_fields = F.filter(
        array_union(json.names("old"), json.names("new")),
        lambda name: ~json.get_member("old", name).eqNullSafe(
            json.get_member("new", name)
        ),
    )
    value_pair = array(
        json.get_member("old", col("field_name")),
        json.get_member("new", col("field_name")),
    )
    change_type = (
        when(isnull("old_value"), "set")
        .when(isnull("new_value"), "cleared")
        .otherwise("edited")
    )
    return (
        changed_df.withColumn("field_name", explode(changed_fields))
        .withColumn("texts", transform(value_pair, json.text))
        .selectExpr(
            *RECORD_KEY,
            "synced_at",
            "field_name",
            "previous_synced_at",
            "texts[0] AS old_value",
            "texts[1] AS new_value"
        )
        .where("old_value IS DISTINCT FROM new_value")
        .withColumn("change", change_type)
    )


def _join_table_dates(
    registry: DataFrame, records_df: DataFrame, index: DataFrame
) -> DataFrame:
    return records_df.join(
        broadcast_if_small(get_table_dates(registry, index)), ["base_id", "table_name"]
    )
