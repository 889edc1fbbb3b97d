SELECT DISTINCT *
FROM training_signups
QUALIFY as_of_date = max(as_of_date) OVER (PARTITION BY state)
    AND (registration_id IS NULL OR 1 = row_number() OVER (
        PARTITION BY state, as_of_date, registration_id
        ORDER BY training_id DESC, training_name DESC, training_status DESC, schedule_id DESC, session_date DESC,
                 start_time DESC, end_time DESC, role_id DESC, role DESC, email DESC, signup_date DESC,
                 status DESC, attended DESC, host_email DESC, quiz_link DESC))
