WITH activity AS (
    SELECT base_id, link['polling_places'] AS record_id, 'checklist' AS kind, created_at AS made_at, false AS is_open
    FROM current_records
    WHERE table_key IN ('checklist_submissions', 'poll_monitoring_checklist')
    UNION ALL
    SELECT base_id, link['polling_place'], 'incident', i.created_at,
           requires_escalation AND escalation_resolved IS NOT TRUE
    FROM incident_reports AS i JOIN current_records USING (base_id, record_id)
    WHERE table_key = 'incident_reports'
)
SELECT state, base_key, record_id, name, county, count(*) FILTER (kind = 'checklist') AS checklists,
       count(*) FILTER (kind = 'incident') AS incidents, count(*) FILTER (is_open) AS open_escalations,
       max(made_at) AS last_activity_at
FROM polling_places LEFT JOIN activity USING (base_id, record_id)
GROUP BY ALL
