SELECT state,
       CASE safe_name(table_name) WHEN 'incident_reports' THEN 'incident' WHEN 'quiz_responses' THEN 'quiz'
           WHEN 'checklist_submissions' THEN 'checklist' WHEN 'poll_monitoring_checklist' THEN 'checklist' END AS kind,
       utc_hour(created_time) AS hour_start, count(DISTINCT (base_id, record_id)) AS submissions
FROM base_records JOIN base_sources USING (base_id)
WHERE enabled AND created_time IS NOT NULL AND kind IS NOT NULL
GROUP BY ALL
