SELECT state, base_type, name AS base_name, base_key, base_id, table_name, safe_name(table_name) AS table_key,
       record_id, created_time AS created_at, fields, as_of_date, synced_at,
       as_of_date = max(as_of_date) OVER (PARTITION BY base_id, table_key) AS is_in_latest_run
FROM base_records JOIN base_sources USING (base_id)
QUALIFY 1 = row_number() OVER (PARTITION BY base_id, table_key, record_id
                               ORDER BY as_of_date DESC, synced_at DESC, table_name DESC)
