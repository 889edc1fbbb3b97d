"""Build undated tables directly from each state's latest pull, for legacy consumers that predate the snapshots."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    map_from_arrays,
    sha2,
    substring,
)

from muster.functions.reading import read_timestamp
from muster.functions.text import slugify
from muster.operators.joins import union_by_name
from muster.operators.small import materialize_if_small
from muster.parallel import map_concurrently
from muster.plans.portal import pulls
from muster.plans.portal.pulls import CLAIMS_FEED, SHIFTS_FEED, USERS_FEED, Feed
from muster.plans.upserts.targets import filter_upsert_bases
from muster.sources.inputs import Inputs
from muster.sources.storage import Warehouse
from muster.sources.versioned import VersionedTable

CURRENT_CLAIMS = "current_claims"


@dataclass(frozen=True)
class FanOutSpec:
    """A feed and a mapping from each extract kind to the SQL expression that computes a row's extract key."""

    feed: Feed
    keys: Mapping[str, str]


FAN_OUT_SPECS = (
    FanOutSpec(
        replace(
            USERS_FEED, readers={**USERS_FEED.readers, "join_date": read_timestamp}
        ),
        {
            "state_users": "state",
            "source_users": "coalesce(source_code, '')",
            "all_users": "'all'",
        },
    ),
    FanOutSpec(CLAIMS_FEED, {"state_claims": "state", "all_claims": "'all'"}),
    FanOutSpec(SHIFTS_FEED, {"state_shifts": "state"}),
)


def fan_out_feeds(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Overwrite each non-empty extract's partition and return row and distinct ID counts for all stored extracts."""
    latest_pulls = materialize_if_small(pulls.get_latest_pulls(inputs.portal_pulls))

    def write_extracts(spec: FanOutSpec) -> DataFrame:
        feed = spec.feed
        records = pulls.parse_typed_records(
            pulls.filter_pages_by_pull(
                pulls.filter_pages_by_feed(inputs.portal_pulls, feed), latest_pulls
            ),
            feed,
        )
        key_by_kind = map_from_arrays(
            lit(list(spec.keys)), array(*map(expr, spec.keys.values()))
        )
        extract_df = records.select(
            *feed.columns, "state", explode(key_by_kind).alias("kind", "extract_key")
        )
        extract_df = extract_df.withColumn(
            "extract", _build_folder_name(col("extract_key"))
        )

        table = warehouse.table(
            f"feeds/{feed.name}", extract_df.schema, ["kind", "extract"]
        )
        table.replace_partitions(extract_df)
        return table.read().select(
            "kind", "extract_key", col(feed.id_column).alias("id")
        )

    return (
        union_by_name(*map_concurrently(warehouse.spark, write_extracts, FAN_OUT_SPECS))
        .groupBy("kind", "extract_key")
        .agg(count("*").alias("row_count"), count_distinct("id").alias("distinct_ids"))
    )


def reload_claims(
    inputs: Inputs, warehouse: Warehouse, destination: str = CURRENT_CLAIMS
) -> VersionedTable:
    """Overwrite the warehouse's ``destination`` table with the claims of all states that have an upsert target.

    If none of those states has any claims, the existing table is kept, since a portal outage is the likely cause.
    """
    pages = pulls.filter_pages_by_feed(inputs.portal_pulls, CLAIMS_FEED)
    latest_pulls = pulls.get_latest_pulls(pages).join(
        filter_upsert_bases(inputs.base_sources), "state", "left_semi"
    )
    claims = pulls.parse_typed_records(
        pulls.filter_pages_by_pull(pages, latest_pulls), CLAIMS_FEED
    ).select(*CLAIMS_FEED.columns, "state")
    table = warehouse.versioned(destination, claims.schema)
    if not claims.isEmpty():
        table.replace(claims)
    return table


def legacy_fanout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the three feeds into per-state, per-source-code and nationwide tables, and return their counts."""
    return fan_out_feeds(Inputs(spark, data_dir), Warehouse.scratch(spark))


def legacy_shift_reload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the claims of the states that have a destination into one table, and return it."""
    return reload_claims(Inputs(spark, data_dir), Warehouse.scratch(spark)).read()


def _build_folder_name(key: Column) -> Column:
    """Combine a readable slug with a hash, so distinct keys get distinct folders even on case-insensitive filesystems."""
    return concat_ws(
        "-", substring(slugify(key, "_"), 1, 40), substring(sha2(key, 256), 1, 32)
    )
