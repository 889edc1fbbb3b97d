-- Each pull, and whether it is the newest good one of its day and of all time.
SELECT feed, state, pulled_at, utc_date(pulled_at) AS as_of_date, count(error) = 0 AS is_good,
       is_good AND pulled_at = max(pulled_at) OVER (PARTITION BY feed, state, as_of_date, is_good) AS wins_day,
       is_good AND pulled_at = max(pulled_at) OVER (PARTITION BY feed, state, is_good) AS is_newest
FROM portal_pulls
GROUP BY feed, state, pulled_at
