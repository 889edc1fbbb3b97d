WITH stored AS (
    SELECT *, as_of_date = max(as_of_date) OVER (PARTITION BY source, state) AS is_latest
    FROM (
        SELECT 'users' AS source, state, norm_email(email) AS email, as_of_date, id::VARCHAR AS ref FROM user_snapshots
        UNION ALL SELECT 'shifts', state, norm_email(email), as_of_date, shift_id::VARCHAR FROM shift_snapshots
        UNION ALL
        SELECT 'trainings', state, norm_email(email), as_of_date, registration_id::VARCHAR FROM training_signups
        UNION ALL SELECT 'board', state, norm_email(parsed_email), as_of_date, task_gid FROM board_tasks
    )
)
SELECT state, email, source, as_of_date, count(source) AS row_count,
       list_sort(list_distinct(list(ref))) AS refs, bool_or(is_latest) IS TRUE AS is_latest
FROM (SELECT DISTINCT state, volunteer_email AS email FROM incident_reports WHERE volunteer_email IS NOT NULL)
LEFT JOIN stored USING (state, email)
GROUP BY ALL
