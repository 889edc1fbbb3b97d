SELECT state, base_key, table_key, record_id, field_name,
       CASE WHEN kind IN ('string', 'number', 'boolean') THEN text END AS value, is_in_latest_run
FROM records_latest JOIN record_members USING (base_id, table_name, record_id, synced_at)
WHERE field_name IN ('Is the entrance step-free?', 'Approx. line length', 'Señales vistas', 'Volunteer''s Phone Number')
