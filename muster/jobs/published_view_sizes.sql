WITH sizes(view_name, width, row_count) AS (
    SELECT 'users_current', 14, count(*) FROM users_current
    UNION ALL SELECT 'shift_volunteers_current', 13, count(*) FROM shift_volunteers_current
    UNION ALL SELECT 'shift_signups', 18, count(*) FROM shift_signups
    UNION ALL SELECT 'records_latest', 13, count(*) FROM records_latest
    UNION ALL SELECT 'quiz_responses', 15, count(*) FROM quiz_responses
    UNION ALL SELECT 'incident_reports', 23, count(*) FROM incident_reports
    UNION ALL SELECT 'checklist_submissions', 13, count(*) FROM checklist_submissions
    UNION ALL SELECT 'polling_places', 13, count(*) FROM polling_places
    UNION ALL SELECT 'shifted_volunteers', 16, count(*) FROM shifted_volunteers
    UNION ALL SELECT 'board_current', 24, count(*) FROM board_current
    UNION ALL SELECT 'tracker_cells_parsed', 14, count(*) FROM tracker_cells_parsed
    UNION ALL SELECT 'volunteer_roster', 27, count(*) FROM volunteer_roster
    UNION ALL SELECT 'volunteer_activity', 8, count(*) FROM volunteer_activity
    UNION ALL SELECT 'sync_health', 7, count(*) FROM sync_health
)
SELECT view_name, CAST(width AS BIGINT) AS column_count, row_count FROM sizes
