-- The kinds of base and table that feed each canonical view.
SELECT *
FROM (VALUES
    ('quiz_responses', 'quiz', 'quiz_responses'),
    ('incident_reports', 'field_report', 'incident_reports'),
    ('checklist_submissions', 'field_report', 'checklist_submissions'),
    ('checklist_submissions', 'field_report', 'poll_monitoring_checklist'),
    ('polling_places', 'field_report', 'polling_places'),
    ('shifted_volunteers', 'field_report', 'shifted_volunteers')
) AS feeds(view_name, base_type, table_key)
