SELECT as_of_date, base_key, safe_name(table_name) AS table_key, record_id, state, created_time, synced_at, fields,
       count(*) OVER (PARTITION BY as_of_date, base_key, table_key, record_id) AS copies
FROM base_records JOIN base_sources USING (base_id)
QUALIFY 1 = row_number() OVER (PARTITION BY as_of_date, base_key, table_key, record_id
                               ORDER BY synced_at DESC, table_name DESC)
