WITH ever AS (
    SELECT lower(email) AS email_key, max(recency) AS recency,
           list_sort(list_distinct(list(lower(source_code)))) AS codes_ever
    FROM ranked_accounts
    WHERE email <> ''
    GROUP BY state, lower(email)
), shifts AS (
    SELECT state, lower(email) AS email_key, count(*) AS claims,
           count(*) FILTER (date >= DATE '2026-10-20') AS upcoming,
           min(date) AS first_shift_date, max(date) AS latest_shift_date
    FROM latest_claims
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY id NULLS LAST, state, email_key) AS row_no, id, first_name, last_name, email,
       phone_number, county, zip_code, state, utc_date(read_timestamp(join_date)) AS join_date, source_code, role,
       training, coalesce(claims, 0) AS shift_count, coalesce(upcoming, 0) AS upcoming_shift_count,
       first_shift_date, latest_shift_date, if(next_date IS NULL, 'Y', 'N') AS active, as_of_date AS last_seen,
       codes_ever
FROM ranked_accounts
JOIN ever USING (recency)
JOIN user_snapshot_days USING (state, as_of_date)
LEFT JOIN shifts USING (state, email_key)
