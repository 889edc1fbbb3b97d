"""Audit the registries for misconfigurations, which raise no error but silently drop rows or columns downstream."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, inline, lit, map_keys

from muster.operators.joins import union_by_name
from muster.operators.small import materialize_if_small, create_local_df
from muster.plans.bases import entities
from muster.plans.bases.canonical import get_source_tables
from muster.plans.bases.catalog import Bases, parse_name_overrides
from muster.plans.boards.captures import volunteer_boards
from muster.plans.upserts.targets import load_targets, create_targets_df


def audit_base_registry(bases: Bases) -> DataFrame:
    """Report unregistered bases and tables, enabled bases never captured, and references to missing fields."""
    registry = bases.registry
    spark = bases.registry.sparkSession
    captured_tables = materialize_if_small(
        bases.records.select("base_id", "table_name").distinct()
    )
    declared_tables = registry.select(
        "base_id", inline("table_schemas")
    ).withColumnRenamed("name", "table_name")
    undeclared_tables = captured_tables.join(registry, "base_id", "left_semi").join(
        declared_tables, ["base_id", "table_name"], "left_anti"
    )

    mapped_fields = create_targets_df(spark, load_targets(registry)).withColumn(
        "field", explode(map_keys("column_by_field"))
    )
    declared_fields = declared_tables.withColumn("field", explode("fields.name"))
    missing_fields = mapped_fields.join(
        declared_fields, ["base_id", "table_name", "field"], "left_anti"
    )

    invalid_overrides = {
        (table.base_id, f"{entity.name}.{name}")
        for entity in entities.ENTITIES
        for table in get_source_tables(bases, entity)
        for name, column in parse_name_overrides(
            table.canonical_overrides, entity.name
        ).items()
        if column is not None and column not in table.fields
    }
    return _build_issue_report(
        "base",
        "base_id",
        **_find_registration_gaps(registry, captured_tables, "base_id"),
        table_not_in_schema=undeclared_tables.withColumnRenamed("table_name", "item"),
        mapped_field_missing=missing_fields.withColumnRenamed("field", "item"),
        override_column_missing=create_local_df(
            spark, invalid_overrides, "base_id string, item string"
        ),
    )


def audit_board_registry(registry: DataFrame, captures: DataFrame) -> DataFrame:
    """Report unregistered boards, enabled boards never captured, and misconfigured volunteer boards."""
    volunteer_registry = volunteer_boards(registry)
    return _build_issue_report(
        "board",
        "project_gid",
        **_find_registration_gaps(
            registry,
            materialize_if_small(captures.select("project_gid").distinct()),
            "project_gid",
        ),
        no_email_source=volunteer_registry.where(
            "NOT email_from_notes AND coalesce(email_field_name, '') = ''"
        ),
        no_stage_order=volunteer_registry.where(
            "zeroifnull(array_size(stage_order)) = 0"
        ),
    )


def _find_registration_gaps(
    registry: DataFrame, captured: DataFrame, key: str
) -> dict[str, DataFrame]:
    return {
        "not_registered": captured.select(key)
        .distinct()
        .join(registry, key, "left_anti"),
        "never_captured": registry.where("enabled").join(captured, key, "left_anti"),
    }


def _build_issue_report(registry: str, key: str, **issues: DataFrame) -> DataFrame:
    def to_issue_rows(issue_type: str, df: DataFrame) -> DataFrame:
        item = col("item") if "item" in df.columns else lit(None).cast("string")
        return df.select(lit(registry), key, lit(issue_type), item).toDF(
            "registry", "source_id", "problem", "item"
        )

    return union_by_name(
        *(to_issue_rows(issue_type, df) for issue_type, df in issues.items())
    )
