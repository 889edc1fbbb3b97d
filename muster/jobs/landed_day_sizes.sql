SELECT source, state, as_of_date, count(*) AS row_count, count(DISTINCT norm_email(email)) AS people
FROM (
    SELECT 'users' AS source, state, as_of_date, email FROM landed_users
    UNION ALL SELECT 'shift_volunteers', state, as_of_date, email FROM landed_claims
    UNION ALL SELECT 'trainings', state, as_of_date, email FROM training_signups
)
GROUP BY ALL
