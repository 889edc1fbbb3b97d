WITH offers AS (
    SELECT DISTINCT as_of_date, base_key, trimmed(email) AS upsert_key,
           (SELECT max(synced_at) FROM base_records AS r WHERE r.base_id = t.base_id AND r.as_of_date <= s.as_of_date)
               AS run
    FROM upsert_targets AS t JOIN shift_snapshots AS s USING (state)
    WHERE as_of_date >= DATE '2026-10-13'
), judged AS (
    SELECT as_of_date, o.base_key, upsert_key,
           CASE WHEN count(*) FILTER (trimmed(key) = upsert_key) > 1 THEN 'skipped_dupe_exact'
                WHEN bool_or(trimmed(key) <> upsert_key) THEN 'case_variant' END AS reason
    FROM offers AS o
    JOIN destination_keys AS d ON d.base_key = o.base_key AND d.synced_at = run AND norm_email(key) = lower(upsert_key)
    GROUP BY as_of_date, o.base_key, upsert_key
)
SELECT *, count(*) OVER (PARTITION BY base_key, upsert_key, reason) AS days_flagged
FROM judged
WHERE reason IS NOT NULL
