SELECT base_id, table_name, record_id, as_of_date, synced_at, created_time, fields,
       min(synced_at) OVER record AS first_synced_at
FROM base_records
WINDOW record AS (PARTITION BY base_id, table_name, record_id)
QUALIFY row_number() OVER (record ORDER BY as_of_date DESC, synced_at DESC) = 1
