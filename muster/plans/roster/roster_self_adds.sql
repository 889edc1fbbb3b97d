SELECT state, email, email_raw, first_name, last_name, phone, county, zip_code, created_at AS joined_at,
       utc_date(created_at) AS first_seen_date, utc_date(synced_at) AS last_seen_date
FROM shifted_volunteers ANTI JOIN roster_portal_people USING (state, email)
WHERE email IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY state, email ORDER BY created_at DESC, record_id DESC, base_id DESC) = 1
