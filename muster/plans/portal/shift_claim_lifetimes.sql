WITH days AS (
    SELECT state, list(DISTINCT as_of_date) AS dates FROM shift_snapshots GROUP BY state
), claims AS (
    SELECT state, norm_email(email) AS email, shift_id,
           first(date ORDER BY as_of_date DESC, date DESC NULLS LAST) AS shift_date,
           min(as_of_date) AS first_seen, max(as_of_date) AS last_seen, count(DISTINCT as_of_date) AS snapshots
    FROM shift_snapshots
    WHERE tidy(email) IS NOT NULL AND shift_id IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT claims.*, list_min(list_filter(dates, lambda day: day > last_seen)) AS gone_on,
       CASE WHEN gone_on IS NULL THEN 'held' WHEN gone_on > shift_date THEN 'expired' ELSE 'cancelled' END AS outcome,
       len(list_filter(dates, lambda day: day BETWEEN first_seen AND last_seen)) > snapshots AS had_gap
FROM claims JOIN days USING (state)
