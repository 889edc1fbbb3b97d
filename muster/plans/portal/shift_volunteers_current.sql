SELECT state, email, min(first_name) AS first_name, min(last_name) AS last_name,
       min(phone_number) AS phone_number, min(county) AS county, min(role) AS role, min(source) AS source,
       count(*) AS shift_count, min(date) AS first_shift_date, max(date) AS latest_shift_date,
       count(*) FILTER (date >= DATE '2026-10-20') AS upcoming_shift_count, max(as_of_date) AS last_synced_at
FROM latest_claims
WHERE email <> ''
GROUP BY state, email
