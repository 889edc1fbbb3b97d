"""Export target registry: default targets and coverage checks for source codes and states."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    lit,
    lower,
    sort_array,
    struct,
    transform,
)

from muster.functions.identity import norm_email
from muster.functions.places import STATE_NAMES
from muster.functions.text import slugify, tidy
from muster.operators.joins import union_by_name
from muster.operators.numbering import number_rows
from muster.operators.sharing import fence
from muster.operators.small import create_local_df
from muster.operators.snapshots import top_row_per_key
from muster.plans.exports.roster import TARGET_KEY_COLUMNS
from muster.plans.portal.accounts import LATEST_ORDER_COLUMNS

# A code with this many active volunteers is probably a partner organization.
MIN_PARTNER_SIZE = 25

# Internal source codes are identified by exact match, mailing prefix or marker substring.
INTERNAL_SOURCE_CODES = ("previous_years", "cc", "adwords", "actionnetwork", "quiz")
MAILING_PREFIX = "email-"
INTERNAL_CODE_MARKER = "homeorg"

# Codes flagged as external in the archive that do not belong to a partner.
NON_PARTNER_CODES = ("previous_years", "quiz", "actionnetwork")


def get_standard_states(spark: SparkSession) -> DataFrame:
    """Return the postal abbreviations of the 50 states and DC."""
    return create_local_df(spark, [(code,) for code in STATE_NAMES], "state string")


def find_unmapped_source_codes(
    latest_users: DataFrame,
    targets: DataFrame,
    min_partner_size: int = MIN_PARTNER_SIZE,
    internal_codes: Collection[str] = INTERNAL_SOURCE_CODES,
) -> DataFrame:
    """Return external source codes with at least ``min_partner_size`` active volunteers and no enabled target."""
    order_columns = LATEST_ORDER_COLUMNS[
        : LATEST_ORDER_COLUMNS.index("source_code") + 1
    ]
    keyed_users = latest_users.where("email <> ''").withColumn(
        "email_key", lower("email")
    )
    counts = (
        top_row_per_key(keyed_users, ["state", "email_key"], order_columns)
        .groupBy(lower(tidy("source_code")).alias("code"))
        .agg(count("*").alias("active_volunteers"))
    )
    code = col("code")
    is_internal = (
        code.isin(*internal_codes)
        | code.startswith(MAILING_PREFIX)
        | code.contains(INTERNAL_CODE_MARKER)
    )
    mapped = targets.where("enabled").select(
        explode(transform("source_codes", lower)).alias("code")
    )
    return (
        fence(counts)
        .where(~is_internal & (col("active_volunteers") >= min_partner_size))
        .join(mapped, "code", "left_anti")
    )


def rank_source_codes(codes: DataFrame) -> DataFrame:
    """Add a ``position`` rank to the output of :func:`find_unmapped_source_codes`, by descending volunteer count."""
    return number_rows(
        codes, [desc("active_volunteers"), "code"], name="position"
    ).select(*codes.columns, "position")


def build_default_targets(
    latest_users: DataFrame, archive: DataFrame, targets: DataFrame
) -> DataFrame:
    """Build a target for each state and each archived external source code still in use."""
    person_codes = (
        latest_users.where("source_code <> ''")
        .groupBy(norm_email("email").alias("email"), "state")
        .agg(F.min("source_code").alias("spelling"))
    )
    external_codes = archive.where("external_flag = 'Y'").select(
        lower("source_code").alias("code")
    )
    partner_targets = (
        fence(person_codes)
        .dropna(subset="email")
        .groupBy("spelling")
        .count()
        .groupBy(lower("spelling").alias("code"))
        .agg(
            F.max(struct("count", "spelling"))["spelling"].alias("label"),
            F.sum("count").alias("volunteers"),
        )
        .join(
            external_codes.where(~col("code").isin(*NON_PARTNER_CODES)),
            "code",
            "left_semi",
        )
        .select(
            lit("source_code").alias("target_type"),
            slugify("code", "-").alias("target_key"),
            "*",
        )
    )
    state_targets = get_standard_states(targets.sparkSession).selectExpr(
        "'state' AS target_type", "state AS target_key", "state AS label"
    )
    registered = targets.select(
        *TARGET_KEY_COLUMNS, lit(False).alias("is_new")
    ).distinct()
    return (
        union_by_name(partner_targets, state_targets)
        .join(registered, TARGET_KEY_COLUMNS, "left")
        .fillna(True, "is_new")
    )


def build_registry_entries(default_targets: DataFrame) -> DataFrame:
    """Convert the output of :func:`build_default_targets` to enabled registry rows.

    Codes that differ only in punctuation share a target.
    """
    return default_targets.groupBy(TARGET_KEY_COLUMNS).agg(
        concat(
            lit("Volunteers - "), F.max(struct("volunteers", "label"))["label"]
        ).alias("sheet_title"),
        sort_array(collect_set("code")).alias("source_codes"),
        lit(True).alias("enabled"),
        array().cast("array<string>").alias("share_with"),
    )


def build_state_presence_flags(**sources: DataFrame) -> DataFrame:
    """Return one row per state in any input DataFrame, with a presence flag named after each keyword argument."""
    tagged_states = union_by_name(
        *(df.select("state", lit(flag).alias("flag")) for flag, df in sources.items())
    )
    return tagged_states.groupBy("state").agg(
        *(bool_or(col("flag") == flag).alias(flag) for flag in sources)
    )
