-- One row per top-level member of each distinct captured payload.
SELECT r.* EXCLUDE (fields), m.key AS field_name, m.value ->> '$' AS text,
       CASE m.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
                   WHEN 'OBJECT' THEN 'object' WHEN 'NULL' THEN NULL ELSE 'number' END AS kind
FROM (SELECT DISTINCT * FROM base_records) AS r, json_each(valid_json(r.fields)) AS m
WHERE json_type(valid_json(r.fields)) = 'OBJECT'
