SELECT event_id, CASE WHEN grouping(r.session_et) = 1 THEN 'TOTAL' ELSE r.session_et END AS session_et,
       count(*) AS signups, count(*) FILTER (status = 'CANCELLED') AS cancelled, signups - cancelled AS active,
       count(DISTINCT nullif(email, '')) AS people
FROM event_rosters AS r
GROUP BY GROUPING SETS ((event_id, r.session_et), (event_id))
