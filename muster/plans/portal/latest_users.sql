SELECT * FROM user_snapshots QUALIFY as_of_date = max(as_of_date) OVER (PARTITION BY state)
