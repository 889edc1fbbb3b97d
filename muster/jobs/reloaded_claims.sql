SELECT * EXCLUDE (wins_day, is_newest, as_of_date, state), state
FROM pulled_claims
WHERE is_newest AND state IN (SELECT state FROM upsert_targets)
