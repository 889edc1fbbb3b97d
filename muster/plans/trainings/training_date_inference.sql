WITH courses AS (
    SELECT state, norm_email(email) AS email, tidy(piece) AS course, min(as_of_date) AS first_listed
    FROM (SELECT state, email, as_of_date, unnest(string_split(training, ',')) AS piece FROM user_snapshots)
    GROUP BY 1, 2, 3
), signed_up AS (
    SELECT state, norm_email(email) AS email, training_name AS course, min(signup_date) AS signup_date
    FROM training_signups_current
    GROUP BY 1, 2, 3
)
SELECT c.*, first_listed = (SELECT min(as_of_date) FROM user_snapshots AS u WHERE u.state = c.state) AS is_floor,
       signup_date, CAST(first_listed - CAST(signup_date AS DATE) AS INTEGER) AS lag_days
FROM courses AS c LEFT JOIN signed_up USING (state, email, course)
WHERE c.email IS NOT NULL AND c.course IS NOT NULL
