SELECT state, email, first_seen_date IS NOT NULL AS ever_in_portal, first_seen_date, last_seen_date,
       ifnull(shift_count, 0) AS shift_count, ifnull(upcoming_shift_count, 0) AS upcoming_shift_count,
       first_shift_date, latest_shift_date
FROM (SELECT DISTINCT state, email FROM shifted_volunteers WHERE email IS NOT NULL)
LEFT JOIN (
    SELECT state, norm_email(email) AS email, min(as_of_date) AS first_seen_date, max(as_of_date) AS last_seen_date
    FROM user_snapshots GROUP BY ALL
) USING (state, email)
LEFT JOIN (
    SELECT state, email, count(*) AS shift_count, count(*) FILTER (is_upcoming) AS upcoming_shift_count,
           min(shift_date) AS first_shift_date, max(shift_date) AS latest_shift_date
    FROM shift_signups GROUP BY ALL
) USING (state, email)
