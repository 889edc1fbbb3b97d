"""Identity resolution for people who use multiple email addresses or volunteer in multiple states."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    length,
    row_number,
    size,
    sort_array,
)

from muster.functions.identity import PERSON_KEY, PHONE_DIGITS, norm_email, norm_phone
from muster.operators.components import connected_components
from muster.operators.joins import lookup_join, union_by_name
from muster.operators.sharing import fence
from muster.session import checkpoint

# A phone shared by more emails than this is treated as an office line or placeholder and excluded from matching.
MAX_EMAILS_PER_PHONE = 10


def resolve_identities(
    *snapshots: DataFrame, max_emails_per_phone: int = MAX_EMAILS_PER_PHONE
) -> DataFrame:
    """Group emails into connected components by shared phone number.

    Return one row per state and email, with the component's minimum email as ``person_key`` and its
    distinct email and state counts.
    """
    raw_contacts = union_by_name(
        *(df.select(*PERSON_KEY, "phone_number") for df in snapshots)
    ).distinct()
    contacts = checkpoint(
        fence(
            raw_contacts.select(
                "state",
                norm_email("email").alias("email"),
                norm_phone("phone_number").alias("phone"),
            )
        ).dropna(subset="email")
    )
    components = connected_components(
        _build_shared_phone_edges(contacts, max_emails_per_phone)
    )
    members = fence(
        contacts.select(PERSON_KEY)
        .distinct()
        .join(components.withColumnRenamed("node", "email"), "email", "left")
        .withColumn("component", coalesce("component", "email"))
    )
    component_stats = members.groupBy("component").agg(
        F.min("email").alias("person_key"),
        count_distinct("email").alias("group_emails"),
        count_distinct("state").alias("group_states"),
    )
    return lookup_join(members, component_stats, ["component"]).select(
        *PERSON_KEY, "person_key", "group_emails", "group_states"
    )


def _build_shared_phone_edges(contacts: DataFrame, max_emails: int) -> DataFrame:
    """Link each phone's emails to its minimum email. This star graph yields the same components as all pairs."""
    # One email over the limit is enough to detect a placeholder, so each task emits at most that many per phone.
    phone_window = Window.partitionBy("phone").orderBy("email")
    return (
        contacts.where(length("phone") == PHONE_DIGITS)
        .select("phone", "email")
        .distinct()
        .withColumn("place", row_number().over(phone_window))
        .where(col("place") <= max_emails + 1)
        .groupBy("phone")
        .agg(sort_array(collect_list("email")).alias("emails"))
        .where(size("emails").between(2, max_emails))
        .select(col("emails")[0], explode("emails"))
    )
