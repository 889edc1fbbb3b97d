WITH persons AS (
    SELECT state, norm_email(email) AS person, list(as_of_date) AS present, min(as_of_date) AS first_seen
    FROM user_snapshots
    WHERE tidy(email) IS NOT NULL
    GROUP BY 1, 2
), presence AS (
    SELECT *, list_contains(present, as_of_date) AS now, list_contains(present, previous_date) AS before
    FROM user_snapshot_days LEFT JOIN persons USING (state)
)
SELECT state, as_of_date, previous_date, count(*) FILTER (now) AS people,
       count(*) FILTER (first_seen = as_of_date) AS new_people,
       count(*) FILTER (now AND first_seen < as_of_date AND NOT before) AS returned,
       count(*) FILTER (before AND NOT now) AS departed, count(*) FILTER (first_seen <= as_of_date) AS all_time
FROM presence
GROUP BY ALL
