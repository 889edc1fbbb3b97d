WITH declared AS (
    SELECT base_id, t.name AS table_name, list_transform(t.fields, lambda f: f.name) AS field_names
    FROM base_sources, unnest(table_schemas) AS schemas(t)
), overridden AS (
    SELECT base_id, base_type, v.key AS view_name, c.key AS output, c.value ->> '$' AS source
    FROM base_sources, json_each(valid_json(canonical_overrides)) AS v, json_each(v.value) AS c
    WHERE c.type = 'VARCHAR'
), boards AS (
    FROM board_sources WHERE enabled AND project_kind = 'volunteer_pipeline'
)
SELECT 'base' AS registry, base_id AS source_id, 'table_not_in_schema' AS problem, table_name AS item
FROM base_records JOIN base_sources USING (base_id) ANTI JOIN declared USING (base_id, table_name)
UNION
SELECT 'base', base_id, 'not_registered', NULL FROM base_records ANTI JOIN base_sources USING (base_id)
UNION
SELECT 'base', base_id, 'never_captured', NULL FROM base_sources ANTI JOIN base_records USING (base_id) WHERE enabled
UNION
SELECT 'base', base_id, 'mapped_field_missing', field_name
FROM field_maps LEFT JOIN declared USING (base_id, table_name)
WHERE list_contains(field_names, field_name) IS NOT TRUE
UNION
SELECT 'base', base_id, 'override_column_missing', view_name || '.' || output
FROM overridden JOIN entity_tables USING (view_name, base_type) JOIN base_column_plan USING (base_id, table_key)
GROUP BY base_id, table_key, view_name, output
HAVING NOT bool_or(column_name = source)
UNION
SELECT 'board', project_gid, 'not_registered', NULL FROM board_captures ANTI JOIN board_sources USING (project_gid)
UNION
SELECT 'board', project_gid, 'never_captured', NULL
FROM board_sources ANTI JOIN board_captures USING (project_gid) WHERE enabled
UNION
SELECT 'board', project_gid, 'no_email_source', NULL
FROM boards WHERE NOT email_from_notes AND nullif(email_field_name, '') IS NULL
UNION
SELECT 'board', project_gid, 'no_stage_order', NULL FROM boards WHERE coalesce(len(stage_order), 0) = 0
