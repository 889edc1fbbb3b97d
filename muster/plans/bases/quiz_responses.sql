SELECT r.state, r.base_key, r.base_id, r.record_id, r.created_at, r.synced_at,
       norm_email(coalesce(r.forced['quiz_responses.email'], [r.own['email']])[1]) AS email,
       coalesce(r.forced['quiz_responses.email_raw'], [r.own['email']])[1] AS email_raw,
       coalesce(r.forced['quiz_responses.full_name'], [r.own['full_name']])[1] AS full_name,
       read_rounded(coalesce(r.forced['quiz_responses.score'], [r.own[grade]])[1]) AS score,
       read_rounded(coalesce(r.forced['quiz_responses.score_max'], [split_part(grade, '_', 5)])[1]) AS score_max,
       score = score_max AS passed,
       read_rounded(coalesce(r.forced['quiz_responses.role_id'], [r.own['role_id']])[1]) AS role_id,
       read_rounded(coalesce(r.forced['quiz_responses.role_id_2'], [r.own['role_id_2']])[1]) AS role_id_2,
       coalesce(r.forced['quiz_responses.shift_type'],
           [if(map_contains(r.own, 'shift'), r.own['shift'], r.own['what_type_of_poll_shift_do_you_want'])])[1]
           AS shift_type
FROM (
    SELECT *, list_min(list_filter(map_keys(own), lambda name: name SIMILAR TO 'correct_answers_out_of_\d+')) AS grade
    FROM current_records
) AS r
WHERE r.base_type = 'quiz' AND r.table_key = 'quiz_responses'
