"""Reports computed directly from raw pulls, without first loading them into snapshot tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_size,
    array_sort,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    date_add,
    explode,
    flatten,
    isnull,
    lit,
    transform,
    when,
    zeroifnull,
)

from muster.functions import csv_text
from muster.functions.identity import norm_email
from muster.functions.reading import read_integer
from muster.functions.text import tidy
from muster.operators.joins import union_by_name
from muster.operators.sharing import fence
from muster.operators.small import broadcast_if_small, materialize_if_small
from muster.operators.snapshots import with_running_max, volume_status
from muster.plans.portal import pulls
from muster.plans.portal.pulls import CLAIMS_FEED, FEEDS, SHIFTS_FEED, PULL_KEYS

NATIONWIDE = "ALL"


def compute_pull_statuses(
    pages: DataFrame, snapshots: Mapping[str, DataFrame]
) -> DataFrame:
    """Count rows received per feed, date and state, and classify empty pulls as expected or regressions.

    ``snapshots`` maps feed names to snapshot tables. The baseline is the most recent earlier
    date on which *any* state has rows, so a state that stops reporting is flagged once, not every day.
    """
    pages = pages.where(col("feed").isin(list(snapshots)))
    row_counts = pages.groupBy(PULL_KEYS).agg(
        zeroifnull(F.sum(array_size(csv_text.records(pulls.extract_csv_body())))).alias(
            "rows_in"
        )
    )
    daily_pulls = pulls.get_daily_pulls(pages).join(row_counts, PULL_KEYS, "left")

    stored_rows = union_by_name(
        *(
            df.select(lit(feed).alias("feed"), "state", "as_of_date")
            for feed, df in snapshots.items()
        )
    )
    prior_counts = fence(
        stored_rows.groupBy("feed", "state", col("as_of_date").alias("prior_date")).agg(
            count("*").alias("prior_rows")
        )
    )
    baselines = prior_counts.withColumn("as_of_date", date_add("prior_date", 1))
    pulls_with_baseline = with_running_max(
        daily_pulls, baselines, ["feed"], "prior_date"
    ).join(prior_counts, ["feed", "state", "prior_date"], "left")
    status = when(isnull("rows_in"), "failed").otherwise(
        volume_status(col("rows_in"), col("prior_rows"))
    )
    return pulls_with_baseline.fillna(0, "prior_rows").select(
        "feed", "as_of_date", "state", "rows_in", "prior_rows", status.alias("status")
    )


def compute_pull_quality(pages: DataFrame) -> DataFrame:
    """Report failed pages, CSV schema drift and IDs that would load as null, per pull."""
    expected_columns = coalesce(
        *(when(col("feed") == feed.name, lit(list(feed.columns))) for feed in FEEDS)
    )
    id_position = array(csv_text.find_column_index("header", col("expected")[0]))
    ids = transform(
        csv_text.records("csv"),
        lambda record: csv_text.extract_fields(record, "id_position")[0],
    )
    parsed_pages = (
        pulls.filter_pages_by_feed(pages, *FEEDS)
        .withColumns({"csv": pulls.extract_csv_body(), "expected": expected_columns})
        .withColumn("header", csv_text.parse_header("csv"))
        .withColumn("id_position", id_position)
        .transform(lambda df: fence(df.drop("body")))
        .withColumn("ids", transform(ids, tidy))
    )

    def collect_distinct_names(column_names: Column) -> Column:
        return array_sort(array_distinct(flatten(collect_set(column_names))))

    def count_ids(predicate) -> Column:
        return zeroifnull(F.sum(array_size(F.filter("ids", predicate))))

    return parsed_pages.groupBy(PULL_KEYS).agg(
        count("*").alias("pages"),
        count("error").alias("failed_pages"),
        zeroifnull(F.sum(array_size("ids"))).alias("records"),
        collect_distinct_names(array_except("expected", "header")).alias(
            "missing_columns"
        ),
        collect_distinct_names(array_except("header", "expected")).alias(
            "extra_columns"
        ),
        count_ids(lambda id_text: id_text.isNull()).alias("blank_ids"),
        count_ids(
            lambda id_text: id_text.isNotNull() & read_integer(id_text).isNull()
        ).alias("unreadable_ids"),
    )


def count_yearly_volunteers(pages: DataFrame, year: int) -> DataFrame:
    """Count distinct people with a shift in ``year``, per state and nationwide, using each state's latest pull."""
    pages = pulls.filter_pages_by_feed(pages, CLAIMS_FEED)
    records = fence(
        pulls.parse_csv_records(
            pulls.filter_pages_by_pull(pages, pulls.get_latest_pulls(pages)),
            ["date", "email"],
        )
    )
    claims = records.where(col("date").startswith(str(year))).select(
        explode(array("state", lit(NATIONWIDE))).alias("state"),
        norm_email("email").alias("email"),
        lit(1).alias("claims"),
    )
    nationwide_default = pages.sparkSession.sql(
        "SELECT ? AS state, 0 AS claims", [NATIONWIDE]
    )
    claim_counts = (
        union_by_name(claims, nationwide_default)
        .groupBy("state", "email")
        .agg(F.sum("claims").alias("claims"))
    )
    return claim_counts.groupBy("state").agg(
        F.sum("claims").alias("claim_rows"),
        F.sum(when(isnull("email"), col("claims")).otherwise(0)).alias(
            "rows_without_email"
        ),
        count("email").alias("volunteers"),
    )


def compute_shift_capacity(pages: DataFrame) -> DataFrame:
    """Return the capacity, distinct claimant count and open slots for each listed shift."""
    latest_pulls = materialize_if_small(
        pulls.get_latest_pulls(
            pulls.filter_pages_by_feed(pages, SHIFTS_FEED, CLAIMS_FEED)
        )
    )
    claim_pulls = pulls.filter_pages_by_feed(latest_pulls, CLAIMS_FEED)

    shift_pages = pulls.filter_pages_by_pull(
        pulls.filter_pages_by_feed(pages, SHIFTS_FEED), latest_pulls
    )
    shifts = (
        fence(
            pulls.parse_typed_records(shift_pages, SHIFTS_FEED).select(
                "state", "id", "date", "volunteers", "filled"
            )
        )
        .dropna(subset="id")
        .groupBy("state", col("id").alias("shift_id"))
        .agg(
            F.max("date").alias("shift_date"),
            F.max("volunteers").alias("capacity"),
            F.max("filled").alias("listed_filled"),
        )
    )
    claim_pages = pulls.filter_pages_by_pull(
        pulls.filter_pages_by_feed(pages, CLAIMS_FEED), latest_pulls
    )
    claimant_counts = (
        fence(pulls.parse_csv_records(claim_pages, ["shift_id", "email"]))
        .groupBy("state", read_integer("shift_id").alias("shift_id"))
        .agg(count_distinct(norm_email("email")).alias("claimants"))
    )
    states_with_claim_pull = broadcast_if_small(
        claim_pulls.select("state", lit(True).alias("claims_known"))
    )

    capacity = col("capacity")
    claimed = col("claimed")
    return (
        shifts.join(claimant_counts, ["state", "shift_id"], "left")
        .join(states_with_claim_pull, "state", "left")
        .withColumn("claimed", when(col("claims_known"), zeroifnull("claimants")))
        .select(
            *shifts.columns,
            "claimed",
            when(capacity > claimed, capacity - claimed)
            .when(capacity <= claimed, 0)
            .alias("open_places"),
            (col("listed_filled") == claimed).alias("counts_agree"),
        )
    )
