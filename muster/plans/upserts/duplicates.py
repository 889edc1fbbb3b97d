"""Detect duplicate destination records and normalize their keys where it is safe to do so."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_repeat,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    explode,
    expr,
    flatten,
    isnotnull,
    isnull,
    lit,
    sha2,
    sort_array,
    to_json,
    transform,
    when,
)

from muster.functions import json_text as json
from muster.functions.binding import let
from muster.functions.identity import norm_email
from muster.functions.text import trim
from muster.operators.joins import lookup_join
from muster.operators.sharing import fence
from muster.plans.upserts.targets import add_record_keys

# Fields that link reports to a volunteer's record. Deleting the record would orphan those reports.
LINK_FIELDS = ("Field Reports", "Checklist Submissions")


def find_duplicate_groups(destination: DataFrame) -> DataFrame:
    """Return the record ids, spelling count and linked ids for each target and email with multiple records.

    Ids, spellings and links are first deduplicated as rows, which spreads a skewed placeholder email across tasks.
    Only the two output arrays are built with ``collect_list``.
    """
    records = add_record_keys(destination).select(
        "base_key",
        "record_id",
        norm_email("key").alias("email"),
        trim("key").alias("spelling"),
        _extract_linked_ids().alias("links"),
    )
    items_by_kind = expr(
        "map('record', array(record_id), 'spelling', array(spelling), 'link', links)"
    )
    item_counts = (
        fence(records)
        .dropna(subset="email")
        .select("*", sha2(to_json("links"), 256).alias("link_set"))
        .select(
            "base_key",
            "email",
            "link_set",
            explode(items_by_kind).alias("kind", "items"),
        )
        .withColumn("item", explode("items"))
        .groupBy("base_key", "email", "kind", "item")
        .agg(
            count("*").alias("times"),
            F.min("link_set").alias("low"),
            F.max("link_set").alias("high"),
        )
    )

    def collect_by_kind(kind: str, value: Column) -> Column:
        return collect_list(when(col("kind") == kind, value))

    repeated_items = array_repeat("item", col("times").cast("int"))
    return (
        item_counts.groupBy("base_key", "email")
        .agg(
            sort_array(flatten(collect_by_kind("record", repeated_items))).alias(
                "record_ids"
            ),
            count_if(col("kind") == "spelling").alias("spellings"),
            bool_or(expr("kind = 'spelling' AND times > 1")).alias(
                "has_exact_duplicate"
            ),
            sort_array(collect_by_kind("link", col("item"))).alias("merged_links"),
            (F.min("low") != F.max("high")).alias("links_differ"),
        )
        .where("size(record_ids) > 1")
    )


def normalize_record_keys(destination: DataFrame) -> DataFrame:
    """Normalize each record's key unless doing so would cause a key collision."""
    records = fence(
        add_record_keys(destination)
        .drop("members")
        .withColumn("email", norm_email("key"))
    )
    duplicate_keys = (
        records.dropna(subset="email")
        .groupBy("base_key", "email")
        .count()
        .where("count > 1")
    )
    action = (
        when(isnull("email"), "no_key")
        .when(isnotnull("count"), "needs_merge")
        .when(expr("key = email"), "keep")
        .otherwise("rekey")
    )
    key_update = create_map("key_field", json.from_string(col("email")))
    updated_fields = json.update_members(json.parse_members("fields"), key_update)
    return (
        lookup_join(records, duplicate_keys, ["base_key", "email"])
        .withColumn("action", action)
        .withColumn(
            "fields",
            when(col("action") == "rekey", updated_fields).otherwise(col("fields")),
        )
        .select(*destination.columns, col("key").alias("old_key"), "action")
    )


def _extract_linked_ids() -> Column:
    link_arrays = (
        let(json.get_member("members", lit(field)), json.items) for field in LINK_FIELDS
    )
    ids = transform(flatten(array_compact(array(*link_arrays))), json.string)
    return sort_array(array_distinct(array_compact(ids)))
