WITH happenings(state, email, event_type, event_at, fallback_date, source_system, source_ref, detail) AS (
    SELECT state, email, 'shift_claimed', claimed_at, shift_date, 'portal', CAST(shift_id AS VARCHAR), location
    FROM shift_signups
    UNION ALL
    SELECT state, email, 'portal_registered', joined_at, NULL, 'portal', CAST(portal_id AS VARCHAR), source_code
    FROM roster_portal_people WHERE joined_at IS NOT NULL
    UNION ALL
    SELECT state, email, 'self_added', joined_at, NULL, 'base', NULL, 'emergency self-add form'
    FROM roster_self_adds WHERE joined_at IS NOT NULL
    UNION ALL
    SELECT state, email, 'board_added', joined_at, NULL, 'board', NULL,
           'added to state board' || coalesce(' (' || source_code || ')', '')
    FROM roster_board_people WHERE joined_at IS NOT NULL
    UNION ALL
    SELECT state, email, 'board_stage_' || lower(regexp_replace(stage, '[^A-Za-z0-9]+', '_', 'g')),
           board_modified_at, NULL, 'board', task_gid, board_name || ': ' || stage
    FROM board_current WHERE stage IS NOT NULL
    UNION ALL
    SELECT state, email, 'quiz_submitted', created_at, NULL, 'base', record_id,
           CASE WHEN score IS NULL THEN base_key ELSE base_key || ': ' || score || '/' || score_max END
    FROM quiz_responses
    UNION ALL
    SELECT state, volunteer_email, 'checklist_submitted', created_at, NULL, 'base', record_id, polling_place
    FROM checklist_submissions
    UNION ALL
    SELECT state, volunteer_email, 'incident_reported', created_at, NULL, 'base', record_id, category
    FROM incident_reports
)
SELECT state, email, event_type, event_at, coalesce(utc_date(event_at), fallback_date) AS event_date,
       source_system, source_ref, detail
FROM happenings
WHERE email IS NOT NULL
