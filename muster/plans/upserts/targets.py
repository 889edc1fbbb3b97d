"""Load the target tables for volunteer upserts and read their existing records."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from muster.functions import json_text as json
from muster.operators.small import collect_small, create_local_df, filter_by_keys
from muster.plans.bases.catalog import parse_name_overrides

# Default mapping from volunteer column to destination field. Each target can override it.
DEFAULT_FIELD_MAP = {
    "email": "Email",
    "first_name": "First Name",
    "last_name": "Last Name",
    "phone_number": "Phone Number",
    "county": "County",
    "state": "State",
}


@dataclass(frozen=True)
class UpsertTarget:
    """A table in a base that its state's volunteers are upserted into."""

    base_key: str
    base_id: str
    state: str
    table_name: str
    field_map: Mapping[str, str | None]

    @property
    def sends_key(self) -> bool:
        """Whether the email key is mapped. Without it, records cannot be matched and every run would insert duplicates."""
        return self.field_map["email"] is not None

    @property
    def key_field(self) -> str:
        return self.field_map["email"] if self.sends_key else DEFAULT_FIELD_MAP["email"]

    @property
    def column_by_field(self) -> dict[str, str]:
        """The source column for each mapped field. The key field always maps to ``email``."""
        mapped = {
            field: column
            for column, field in self.field_map.items()
            if field is not None
        }
        return {**mapped, self.key_field: "email"}


def filter_upsert_bases(registry: DataFrame) -> DataFrame:
    """Return the registry rows for bases with upserts enabled and a target table configured."""
    return registry.where("upsert_enabled AND upsert_table IS NOT NULL")


def load_targets(registry: DataFrame) -> list[UpsertTarget]:
    """Load the upsert targets, applying each target's overrides to the default field map."""
    entries = filter_upsert_bases(registry).select(
        "base_key", "base_id", "state", "upsert_table", "field_map_overrides"
    )
    targets = [
        UpsertTarget(
            entry["base_key"],
            entry["base_id"],
            entry["state"],
            entry["upsert_table"],
            {**DEFAULT_FIELD_MAP, **parse_name_overrides(entry["field_map_overrides"])},
        )
        for entry in collect_small(entries, "upsert targets")
    ]
    return sorted(targets, key=lambda target: target.base_key)


def validate_upsert_keys(targets: Sequence[UpsertTarget]) -> None:
    """Raise ``ValueError`` if any target does not map the email key."""
    if invalid_base_keys := [
        target.base_key for target in targets if not target.sends_key
    ]:
        raise ValueError(
            f"the field map must keep the email key: {', '.join(invalid_base_keys)}"
        )


def create_targets_df(
    spark: SparkSession, targets: Sequence[UpsertTarget]
) -> DataFrame:
    """Create a DataFrame of the targets. They have already passed a size check, so it is safe to broadcast."""
    rows = [
        (t.base_key, t.base_id, t.state, t.table_name, t.key_field, t.column_by_field)
        for t in targets
    ]
    schema = """base_key string, base_id string, state string, table_name string, key_field string,
        column_by_field map<string, string>"""
    return create_local_df(spark, rows, schema)


def get_latest_target_runs(
    records: DataFrame, targets: Sequence[UpsertTarget]
) -> DataFrame:
    """Return :func:`create_targets_df` rows with their base's latest ``synced_at``, or null if it has no runs."""
    runs = records.groupBy("base_id").agg(F.max("synced_at").alias("synced_at"))
    return create_targets_df(records.sparkSession, targets).join(
        runs, "base_id", "left"
    )


def get_destination_records(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the distinct records in the target tables for the given runs."""
    run_keys = runs.select(
        "base_id", "table_name", "synced_at", "base_key", "key_field"
    ).distinct()
    columns = ["base_key", "synced_at", "record_id", "key_field", "fields"]
    return (
        filter_by_keys(records, run_keys, prune_on="synced_at")
        .select(columns)
        .distinct()
    )


def add_record_keys(destination: DataFrame) -> DataFrame:
    """Add each record's parsed ``members`` and its raw ``key``, which is null unless the value is a string."""
    return (
        destination.withColumn("members", json.parse_members("fields"))
        .withColumn("key", json.get_member("members", col("key_field")))
        .withColumn("key", json.string(col("key")))
    )
