SELECT state, norm_email(c.email) AS email, c.email AS email_raw, tidy(first_name) AS first_name,
       tidy(last_name) AS last_name, norm_phone(phone_number) AS phone, tidy(county) AS county,
       tidy(role) AS role, tidy(source) AS source_code, shift_id,
       CASE WHEN trimmed(inserted_at) LIKE '____-__-__ __:__:__' THEN read_timestamp(inserted_at) END AS claimed_at,
       date AS shift_date, start_time, end_time, timezone, tidy(locations) AS location,
       coalesce(date >= DATE '2026-10-20', false) AS is_upcoming, as_of_date AS portal_as_of_date
FROM latest_claims AS c
