SELECT typed_table, record_id, column_name, CASE WHEN landed_type = 'string' THEN text END AS string_value,
       CASE WHEN landed_type = 'double' THEN CAST(text AS DOUBLE) END AS double_value,
       CASE WHEN landed_type = 'bigint' THEN CAST(text AS BIGINT) END AS bigint_value,
       CASE WHEN landed_type = 'boolean' THEN text = 'true' END AS boolean_value,
       CASE WHEN landed_type = 'timestamp' THEN read_timestamp(text) END AS timestamp_value
FROM current_cells JOIN landed_columns USING (typed_table, column_name)
WHERE text IS NOT NULL AND (suits OR landed_type = 'string')
