WITH people AS (
    SELECT min(source_code) AS spelling
    FROM latest_users
    WHERE source_code <> '' AND tidy(email) IS NOT NULL
    GROUP BY state, norm_email(email)
), partners AS (
    SELECT lower(spelling) AS code, first(spelling ORDER BY n DESC, spelling DESC) AS label,
           CAST(sum(n) AS BIGINT) AS volunteers
    FROM (SELECT spelling, count(*) AS n FROM people GROUP BY spelling)
    WHERE code IN (SELECT lower(source_code) FROM code_archive WHERE external_flag = 'Y')
      AND code NOT IN ('previous_years', 'quiz', 'actionnetwork')
    GROUP BY code
), proposed AS (
    SELECT 'source_code' AS target_type, regexp_replace(code, '[^a-z0-9]+', '-', 'g') AS target_key, * FROM partners
    UNION ALL
    SELECT 'state', code, NULL, code, NULL FROM us_states
)
SELECT *, NOT EXISTS (FROM export_targets AS e WHERE e.target_type = p.target_type AND e.target_key = p.target_key)
              AS is_new
FROM proposed AS p
