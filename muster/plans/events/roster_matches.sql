SELECT signup_id, event_id, s.email, s.phone,
       ifnull(list(r.state ORDER BY r.state) FILTER (r.state IS NOT NULL), []) AS states,
       bool_or(r.is_active) IS TRUE AS is_active, bool_or(r.phone = s.phone) IS TRUE AS phone_agrees,
       ifnull(sum(r.upcoming_shift_count), 0)::BIGINT AS upcoming_shift_count
FROM (
    SELECT signup_id, event_id, norm_email(coalesce(user__email_address, email_at_signup)) AS email,
           norm_phone(coalesce(user__phone_number, phone_number_at_signup)) AS phone
    FROM event_signups
) AS s
LEFT JOIN volunteer_roster AS r ON r.email = s.email
GROUP BY ALL
