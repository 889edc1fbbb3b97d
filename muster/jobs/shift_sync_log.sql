WITH pulled AS (
    SELECT * FROM pull_status WHERE feed = 'shift_volunteers' AND as_of_date = DATE '2026-10-20'
), volunteers AS (
    SELECT DISTINCT state, email FROM landed_claims
    QUALIFY email <> '' AND as_of_date = max(as_of_date) OVER (PARTITION BY state)
), planned AS (
    SELECT t.base_key, email, trimmed(email) = '' AS is_blank, count(key) AS any_case,
           count(*) FILTER (trimmed(key) = trimmed(email)) AS exact
    FROM upsert_targets AS t
    JOIN volunteers USING (state)
    LEFT JOIN (FROM destination_keys WHERE is_current) AS d
      ON d.base_key = t.base_key AND norm_email(key) = norm_email(email)
    GROUP BY t.base_key, email
), served AS (
    SELECT base_key, 'ok' AS status, count(email) AS rows_in, count(*) FILTER (NOT is_blank AND exact <= 1) AS written,
           count(*) FILTER (is_blank) AS blank, count(*) FILTER (exact > 1) AS ambiguous,
           count(*) FILTER (exact <= 1 AND any_case > exact) AS twins
    FROM upsert_targets LEFT JOIN planned USING (base_key)
    WHERE state IN (SELECT state FROM pulled WHERE status <> 'failed')
    GROUP BY base_key
)
SELECT as_of_date, 'pull' AS stage, state AS scope, state, status, rows_in, rows_in AS rows_written, prior_rows,
       NULL AS skipped_blank, NULL AS skipped_dupe_exact, NULL AS case_variants
FROM pulled
UNION ALL
SELECT DATE '2026-10-20', 'upsert', base_key, state, coalesce(status, 'failed'), rows_in, written, NULL, blank,
       ambiguous, twins
FROM upsert_targets LEFT JOIN served USING (base_key)
