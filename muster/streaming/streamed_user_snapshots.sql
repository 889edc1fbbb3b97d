SELECT * EXCLUDE (wins_day, is_newest) FROM pulled_users WHERE wins_day
