WITH steps AS (
    SELECT *, lag(synced_at) OVER (PARTITION BY base_id, table_name, record_id ORDER BY synced_at) AS previous_synced_at
    FROM (SELECT DISTINCT base_id, table_name, record_id, synced_at FROM base_records)
), compared AS (
    SELECT base_id, table_name, record_id, s.synced_at, field_name, previous_synced_at,
           max(text) FILTER (m.synced_at = previous_synced_at) AS old_value,
           max(text) FILTER (m.synced_at = s.synced_at) AS new_value
    FROM steps AS s JOIN record_members AS m USING (base_id, table_name, record_id)
    WHERE previous_synced_at IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN old_value IS NULL THEN 'set' WHEN new_value IS NULL THEN 'cleared' ELSE 'edited' END AS change
FROM compared
WHERE old_value IS DISTINCT FROM new_value
