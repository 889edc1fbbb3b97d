SELECT *
FROM shift_snapshots
ANTI JOIN (FROM judged_pulls WHERE feed = 'shift_volunteers' AND is_good) USING (state, as_of_date)
UNION ALL
SELECT * EXCLUDE (wins_day, is_newest) FROM pulled_claims WHERE wins_day
