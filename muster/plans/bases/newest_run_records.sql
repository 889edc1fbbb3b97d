SELECT DISTINCT * FROM base_records QUALIFY synced_at = max(synced_at) OVER (PARTITION BY base_id)
