WITH sheets AS (
    SELECT d.state, d.as_of_date, lower(email) AS email_key,
           row_number() OVER (PARTITION BY d.state, d.as_of_date
                              ORDER BY first(id ORDER BY u.as_of_date DESC, id DESC), lower(email)) AS row_no
    FROM user_snapshot_days AS d JOIN user_snapshots AS u ON u.state = d.state AND u.as_of_date <= d.as_of_date
    WHERE email <> ''
    GROUP BY d.state, d.as_of_date, lower(email)
)
SELECT d.state, d.as_of_date, count(before.row_no) AS rows_before, count(now.row_no) AS rows_now,
       count(*) FILTER (before.row_no <> now.row_no) AS moved_rows,
       min(before.row_no) FILTER (before.row_no <> now.row_no) AS first_moved_row, moved_rows = 0 AS is_append_only
FROM user_snapshot_days AS d
LEFT JOIN sheets AS now ON now.state = d.state AND now.as_of_date = d.as_of_date
LEFT JOIN sheets AS before
  ON before.state = d.state AND before.as_of_date = d.previous_date AND before.email_key = now.email_key
WHERE d.previous_date IS NOT NULL
GROUP BY d.state, d.as_of_date
