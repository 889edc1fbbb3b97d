SELECT *, lag(as_of_date) OVER days AS previous_date, lead(as_of_date) OVER days AS next_date,
       row_number() OVER days AS day_no
FROM (SELECT DISTINCT state, as_of_date FROM user_snapshots)
WINDOW days AS (PARTITION BY state ORDER BY as_of_date)
