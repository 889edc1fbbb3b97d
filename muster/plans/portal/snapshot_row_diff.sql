WITH counted AS (
    SELECT d.state, d.previous_date AS old_date, d.as_of_date AS new_date,
           count(*) FILTER (u.as_of_date = d.previous_date) AS old_copies,
           count(*) FILTER (u.as_of_date = d.as_of_date) AS new_copies, u.* EXCLUDE (as_of_date, state)
    FROM user_snapshot_days AS d JOIN user_snapshots AS u ON u.state = d.state
    WHERE d.next_date IS NULL AND d.previous_date IS NOT NULL
    GROUP BY ALL
)
SELECT state, old_date, new_date,
       CASE WHEN old_copies = 0 THEN 'added' WHEN new_copies = 0 THEN 'removed' ELSE 'copies' END AS change,
       * EXCLUDE (state, old_date, new_date)
FROM counted
WHERE old_copies <> new_copies
