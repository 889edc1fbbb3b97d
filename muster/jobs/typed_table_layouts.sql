SELECT typed_table, newest_run, count(record_id) AS row_count, max(synced_at) AS synced_at,
       ['_record_id', '_created_time'] || ifnull(names, []) || ['_synced_at'] AS column_names,
       ['string', 'timestamp'] || ifnull(types, []) || ['timestamp'] AS column_types
FROM (
    SELECT base_id, entry.name AS table_name, base_key || '__' || safe_name(entry.name) AS typed_table
    FROM (SELECT *, unnest(table_schemas) AS entry FROM base_sources WHERE enabled)
    WHERE list_contains(exclude_tables, entry.name) IS NOT TRUE
)
LEFT JOIN (SELECT base_id, max(synced_at) AS newest_run FROM base_records GROUP BY ALL) USING (base_id)
LEFT JOIN (
    SELECT DISTINCT base_id, table_name, record_id, synced_at
    FROM base_records QUALIFY synced_at = max(synced_at) OVER (PARTITION BY base_id)
) USING (base_id, table_name)
LEFT JOIN (
    SELECT typed_table, list(column_name ORDER BY position) AS names, list(landed_type ORDER BY position) AS types
    FROM landed_columns JOIN base_column_plan USING (typed_table, column_name) GROUP BY ALL
) USING (typed_table)
GROUP BY typed_table, newest_run, names, types
