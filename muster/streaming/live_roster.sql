SELECT state, email, portal_id, first_name, last_name, source_code, phone, first_seen_date, last_seen_date,
       source_codes_ever, is_active
FROM roster_portal_people
