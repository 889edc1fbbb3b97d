WITH matched AS (
    SELECT t.base_key, email, trimmed(email) AS upsert_key, count(key) AS any_case,
           count(*) FILTER (trimmed(key) = trimmed(email)) AS exact_matches,
           min(record_id) FILTER (trimmed(key) = trimmed(email)) AS exact_record
    FROM upsert_targets AS t
    JOIN shift_volunteers_current USING (state)
    LEFT JOIN (FROM destination_keys WHERE is_current) AS d
      ON d.base_key = t.base_key AND norm_email(key) = norm_email(email)
    GROUP BY t.base_key, email
)
SELECT base_key, email, upsert_key, exact_matches,
       CASE WHEN upsert_key = '' THEN 'skip_blank' WHEN exact_matches > 1 THEN 'skip_dupe_exact'
            WHEN exact_matches = 1 THEN 'update' ELSE 'insert' END AS action,
       CASE WHEN action = 'update' THEN exact_record END AS record_id,
       action IN ('insert', 'update') AND any_case > exact_matches AS is_case_variant
FROM matched
