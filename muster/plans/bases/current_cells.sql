-- One row per current record and planned column, whether the record fills it or not.
SELECT p.*, r.record_id, r.created_time, r.synced_at, m.text, m.kind,
       CASE planned_type WHEN 'double' THEN kind = 'number' WHEN 'boolean' THEN kind = 'boolean'
                         WHEN 'bigint' THEN kind = 'number' AND try_cast(text AS DOUBLE) % 1 = 0
                         WHEN 'timestamp' THEN kind = 'string' AND read_timestamp(text) IS NOT NULL
                         ELSE true END OR kind IS NULL AS suits
FROM base_column_plan AS p
JOIN newest_run_records AS r USING (base_id, table_name)
LEFT JOIN record_members AS m USING (base_id, table_name, record_id, synced_at, field_name)
