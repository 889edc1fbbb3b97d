SELECT *
FROM user_snapshots ANTI JOIN (FROM judged_pulls WHERE feed = 'users' AND is_good) USING (state, as_of_date)
UNION ALL
SELECT * EXCLUDE (wins_day, is_newest, pulled_at) FROM pulled_users WHERE wins_day
