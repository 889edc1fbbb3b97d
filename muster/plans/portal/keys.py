"""Join key diagnostics for claims and accounts: compare candidate keys and find unmatched claimants."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    collect_list,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from muster.functions.identity import PERSON_KEY, norm_email, norm_phone, phone_suffix
from muster.functions.text import trim
from muster.operators.joins import union_by_name
from muster.operators.sharing import fence
from muster.plans.portal import accounts, claims

METRIC_COLUMNS = [
    "raw_emails",
    "lower_emails",
    "normal_emails",
    "phones_changed",
    "claimants",
    "unmatched_normal",
    "unmatched_raw",
]


def build_join_key_report(
    latest_users: DataFrame, latest_claims: DataFrame
) -> DataFrame:
    """Count distinct emails and unmatched claimants per state for the candidate join keys."""
    tagged_emails = union_by_name(
        latest_users.select("state", "email", lit(True).alias("is_account")),
        latest_claims.select("state", "email", lit(False).alias("is_account")),
    )
    raw_email_flags = tagged_emails.groupBy("state", "email").agg(
        bool_or("is_account").alias("has_account"),
        bool_or(expr("NOT is_account")).alias("has_claim"),
    )
    person_stats = raw_email_flags.groupBy(
        "state", norm_email("email").alias("person")
    ).agg(
        count_if("has_account").alias("raw_emails"),
        count_distinct(expr("if(has_account, lower(email), NULL)")).alias(
            "lower_emails"
        ),
        bool_or("has_claim").alias("is_claimant"),
        bool_or(expr("has_account AND has_claim")).alias("spelled_alike"),
    )
    email_stats = (
        fence(person_stats)
        .dropna(subset="person")
        .groupBy("state")
        .agg(
            F.sum("raw_emails").alias("raw_emails"),
            F.sum("lower_emails").alias("lower_emails"),
            count_if(expr("raw_emails > 0")).alias("normal_emails"),
            count_if("is_claimant").alias("claimants"),
            count_if(expr("is_claimant AND raw_emails = 0")).alias("unmatched_normal"),
            count_if(expr("is_claimant AND NOT spelled_alike")).alias("unmatched_raw"),
        )
    )
    phone_differs = (trim("phone_number") != "") & ~phone_suffix(
        "phone_number"
    ).eqNullSafe(norm_phone("phone_number"))
    phone_stats = latest_users.groupBy("state").agg(
        count_distinct(when(phone_differs, struct(*latest_users.columns))).alias(
            "phones_changed"
        )
    )
    return (
        phone_stats.join(email_stats, "state", "left")
        .select("state", *METRIC_COLUMNS)
        .fillna(0)
    )


def find_claimants_without_account(
    latest_claims: DataFrame, users: DataFrame, run_date: date
) -> DataFrame:
    """Return claimants with no current account in their shift's state, each with the likely ``reason``."""
    unmatched = (
        claims.compute_shift_totals(
            latest_claims, norm_email("email").alias("email"), run_date
        )
        .dropna(subset="email")
        .join(accounts.people(accounts.latest(users)), PERSON_KEY, "left_anti")
    )
    states_by_email = (
        accounts.people(users)
        .groupBy("email")
        .agg(collect_list("state").alias("states"))
    )
    reason = (
        when(isnull("states"), "never_registered")
        .when(array_contains("states", col("state")), "left_portal")
        .otherwise("other_state")
    )
    return unmatched.join(states_by_email, "email", "left").select(
        *PERSON_KEY, *claims.SHIFT_COUNT_COLUMNS, reason.alias("reason")
    )
