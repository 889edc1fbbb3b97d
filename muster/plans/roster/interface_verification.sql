WITH listed AS (
    SELECT state, email, count(*) AS roster_rows FROM volunteer_roster GROUP BY ALL
), items(check_name, state, fails) AS (
    SELECT 'roster_grain', state, roster_rows > 1 FROM listed
    UNION ALL
    SELECT 'active_matches_current', state, r.is_active IS NULL OR u.last_synced_at IS NULL
    FROM (FROM volunteer_roster WHERE in_portal AND is_active) AS r FULL JOIN users_current AS u USING (state, email)
    UNION ALL
    SELECT 'email_shape', state, NOT regexp_full_match(email, '[^@\s\pZ]+@[^@\s\pZ]+') FROM volunteer_roster
    UNION ALL
    SELECT 'phone_shape', state, length(phone) <> 10 FROM volunteer_roster WHERE phone IS NOT NULL
    UNION ALL
    SELECT 'claimant_on_roster', state, roster_rows IS NULL
    FROM (SELECT DISTINCT state, email FROM shift_signups WHERE email IS NOT NULL) LEFT JOIN listed USING (state, email)
    UNION ALL
    SELECT 'board_email_on_roster', state, roster_rows IS NULL
    FROM board_current LEFT JOIN listed USING (state, email) WHERE email IS NOT NULL
    UNION ALL
    SELECT 'board_has_email', state, email IS NULL FROM board_current
)
SELECT check_name, state, count(*) AS checked, count(*) FILTER (fails) AS failures, failures = 0 AS passed
FROM items
GROUP BY check_name, state
