SELECT state, norm_email(email) AS email, min(trimmed(first_name)) AS first_name,
       min(trimmed(last_name)) AS last_name, min(right(phone_number, 10)) AS phone_number, min(county) AS county,
       min(zip_code) AS zip_code, min(role) AS role, min(source_code) AS source_code,
       min(read_timestamp(join_date)) AS join_date, min(training) AS training, min(shifted) AS shifted,
       max(id) AS portal_id, max(as_of_date) AS last_synced_at
FROM latest_users
WHERE tidy(email) IS NOT NULL
GROUP BY 1, 2
