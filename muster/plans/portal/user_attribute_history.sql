WITH daily AS (
    SELECT state, person, as_of_date, tidy(source_code) AS source_code, tidy(role) AS role,
           tidy(county) AS county, tidy(training) AS training, norm_phone(phone_number) AS phone
    FROM ranked_accounts
    WHERE person IS NOT NULL
    QUALIFY recency = max(recency) OVER (PARTITION BY state, person, as_of_date)
), islands AS (
    SELECT *, day_no - row_number() OVER (
               PARTITION BY state, person, source_code, role, county, training, phone ORDER BY day_no) AS island
    FROM daily JOIN user_snapshot_days USING (state, as_of_date)
)
SELECT state, person AS email,
       CAST(row_number() OVER (PARTITION BY state, person ORDER BY min(as_of_date)) AS INTEGER) AS version,
       source_code, role, county, training, phone, min(as_of_date) AS valid_from,
       last(next_date ORDER BY as_of_date) AS valid_to, valid_to IS NULL AS is_current
FROM islands
GROUP BY state, person, source_code, role, county, training, phone, island
