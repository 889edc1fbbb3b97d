WITH declared AS (
    SELECT DISTINCT base_id, t.name AS table_name, f.name AS field_name, true AS is_declared
    FROM base_sources, unnest(table_schemas) AS schemas(t), unnest(t.fields) AS listed(f)
)
SELECT base_key, table_name, field_name, min(as_of_date) AS first_seen, max(as_of_date) AS last_seen,
       count(DISTINCT record_id) AS records, list_sort(list(DISTINCT kind)) AS json_kinds,
       count(is_declared) > 0 AS in_schema
FROM record_members
JOIN base_sources USING (base_id)
LEFT JOIN declared USING (base_id, table_name, field_name)
WHERE kind IS NOT NULL
GROUP BY base_key, table_name, field_name
