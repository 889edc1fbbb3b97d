"""Match event signups to the roster using only the published SQL views and functions available to any consumer."""

from pyspark.sql import DataFrame

# Aggregate the roster to one row per email first to avoid join fan-out. The extra hash join key spreads signups with
# a null email across partitions, and lets adaptive query execution split a partition skewed by a placeholder address.
_ROSTER_MATCHES_SQL = """
WITH signups AS (
    SELECT signup_id, event_id,
           norm_email(coalesce(user__email_address, email_at_signup)) AS email,
           norm_phone(coalesce(user__phone_number, phone_number_at_signup)) AS phone
    FROM {signups}
), addresses AS (
    SELECT email, sort_array(collect_list(state)) AS states, bool_or(is_active) AS is_active,
           collect_set(phone) AS phones, sum(upcoming_shift_count) AS upcoming_shift_count
    FROM global_temp.volunteer_roster
    GROUP BY email
)
SELECT signup_id, event_id, signups.email, phone,
       coalesce(states, array()) AS states,
       is_active IS TRUE AS is_active,
       array_contains(phones, phone) IS TRUE AS phone_agrees,
       zeroifnull(upcoming_shift_count) AS upcoming_shift_count
FROM signups LEFT JOIN addresses
    ON signups.email = addresses.email
    AND xxhash64(coalesce(signups.email, string(signup_id))) = xxhash64(addresses.email)
"""


def roster_matches(signups: DataFrame) -> DataFrame:
    """Enrich each signup with roster data, matched by email across all states. The roster layer must be published.

    The profile's email and phone take precedence. Values entered at signup are used only where the profile's are null.
    """
    return signups.sparkSession.sql(_ROSTER_MATCHES_SQL, signups=signups)
