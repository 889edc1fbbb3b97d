WITH active AS (
    SELECT lower(tidy(source_code)) AS code
    FROM ranked_accounts JOIN user_snapshot_days USING (state, as_of_date)
    WHERE next_date IS NULL AND email <> ''
    QUALIFY recency = max(recency) OVER (PARTITION BY state, lower(email))
)
SELECT code, count(*) AS active_volunteers, row_number() OVER (ORDER BY count(*) DESC, code) AS position
FROM active
ANTI JOIN (SELECT lower(unnest(source_codes)) AS code FROM export_targets WHERE enabled) USING (code)
WHERE code NOT IN ('previous_years', 'cc', 'adwords', 'actionnetwork', 'quiz')
  AND code NOT LIKE 'email-%' AND code NOT LIKE '%homeorg%'
GROUP BY code
HAVING count(*) >= 25
