WITH unanswered AS (
    SELECT feed FROM judged_pulls GROUP BY feed, state, as_of_date HAVING NOT bool_or(is_good)
), exported AS (
    SELECT target_key
    FROM (SELECT state, list(lower(source_code)) AS codes
          FROM landed_users WHERE email <> '' GROUP BY state, lower(email))
    JOIN export_targets
      ON if(target_type = 'state', state = target_key,
            list_has_any(codes, list_transform(source_codes, lambda code: lower(code))))
    WHERE enabled
), steps(step_no, job, row_count, failed_scopes) AS (
    SELECT 1, 'board_capture_job', count(*), 0 FROM board_tasks
    UNION ALL
    SELECT 2, 'tracker_capture_job', count(*), (SELECT count(*) FROM tracker_layout_checks WHERE status <> 'ok')
    FROM tracker_cells
    UNION ALL
    SELECT 3, 'training_sync_job', count(*), 0 FROM training_signups
    UNION ALL
    SELECT 4, 'shift_landing_job', count(*), (SELECT count(*) FROM unanswered WHERE feed = 'shift_volunteers')
    FROM landed_claims
    UNION ALL
    SELECT 5, 'user_sync_job', count(*), (SELECT count(*) FROM unanswered WHERE feed = 'users') FROM landed_users
    UNION ALL
    SELECT 6, 'base_capture_job', count(DISTINCT (typed_table, record_id)), 0 FROM current_cells
    UNION ALL
    SELECT 7, 'volunteer_export_job', count(*), 0 FROM exported
)
SELECT step_no, job, if(failed_scopes > 0, 'partial', 'ok') AS status, row_count, failed_scopes FROM steps
