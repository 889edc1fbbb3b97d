WITH feeders AS (
    SELECT DISTINCT view_name, base_key AS feeder
    FROM base_column_plan JOIN base_sources USING (base_id) JOIN entity_tables USING (base_type, table_key)
), fed AS (
    SELECT to_json(t) AS doc FROM (FROM feeders LEFT JOIN quiz_responses ON base_key = feeder) AS t
    WHERE view_name = 'quiz_responses'
    UNION ALL
    SELECT to_json(t) FROM (FROM feeders LEFT JOIN incident_reports ON base_key = feeder) AS t
    WHERE view_name = 'incident_reports'
    UNION ALL
    SELECT to_json(t) FROM (FROM feeders LEFT JOIN checklist_submissions ON base_key = feeder) AS t
    WHERE view_name = 'checklist_submissions'
    UNION ALL
    SELECT to_json(t) FROM (FROM feeders LEFT JOIN polling_places ON base_key = feeder) AS t
    WHERE view_name = 'polling_places'
    UNION ALL
    SELECT to_json(t) FROM (FROM feeders LEFT JOIN shifted_volunteers ON base_key = feeder) AS t
    WHERE view_name = 'shifted_volunteers'
)
SELECT doc ->> 'view_name' AS view_name, doc ->> 'feeder' AS base_key, column_name,
       count(doc ->> 'record_id') AS row_count, count(doc ->> column_name) AS non_null,
       non_null / nullif(row_count, 0) AS fill_rate
FROM (SELECT doc, unnest(json_keys(doc)[9:]) AS column_name FROM fed)
WHERE column_name <> 'in_portal'
GROUP BY 1, 2, 3
