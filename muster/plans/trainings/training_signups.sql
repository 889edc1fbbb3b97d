SELECT as_of_date, registration_id, training_id, training_name, training_status, schedule_id, session_date,
       start_time, end_time, role_id, role, email, signup_date, status, attended, host_email, quiz_link, state
FROM training_catalog JOIN training_roster_entries USING (as_of_date, state, training_id)
WHERE has_show_page AND (list_contains(schedule_ids, schedule_id) OR (len(schedule_ids) = 0 AND schedule_id IS NULL))
