WITH stored AS (
    SELECT 'users' AS feed, state, as_of_date FROM user_snapshots
    UNION ALL
    SELECT 'shift_volunteers', state, as_of_date FROM shift_snapshots
), days AS (
    SELECT feed, as_of_date, state, bool_or(is_good) AS has_good_pull
    FROM judged_pulls
    WHERE feed IN ('users', 'shift_volunteers')
    GROUP BY ALL
), counted AS (
    SELECT feed, as_of_date, state,
           CASE WHEN has_good_pull THEN (
               SELECT count(*) FROM pulled_records AS r
               WHERE r.wins_day AND r.feed = d.feed AND r.state = d.state AND r.as_of_date = d.as_of_date
           ) END AS rows_in,
           (SELECT count(*) FROM stored AS s
            WHERE s.feed = d.feed AND s.state = d.state AND s.as_of_date = (
                SELECT max(e.as_of_date) FROM stored AS e WHERE e.feed = d.feed AND e.as_of_date < d.as_of_date
           )) AS prior_rows
    FROM days AS d
)
SELECT *, CASE WHEN rows_in IS NULL THEN 'failed' WHEN rows_in > 0 THEN 'ok'
               WHEN prior_rows > 0 THEN 'regressed' ELSE 'empty' END AS status
FROM counted
