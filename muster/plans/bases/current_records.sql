-- Current records with maps by column name of their field texts (own) and first linked ids (link).
-- An override puts its value into forced under 'view.column', in a list so that a forced null is not null.
WITH overrides AS (
    SELECT base_id, v.key || '.' || c.key AS target, c.value ->> '$' AS source
    FROM base_sources, json_each(valid_json(canonical_overrides)) AS v, json_each(v.value) AS c
    WHERE v.type = 'OBJECT'
), records AS (
    SELECT base_id, table_key, record_id, created_time, synced_at, map(list(column_name), list(text)) AS own,
           map(list(column_name), list(CASE WHEN kind = 'array' THEN text ->> '$[0]' END)) AS link
    FROM current_cells
    GROUP BY base_id, table_key, record_id, created_time, synced_at
)
SELECT state, base_key, base_id, record_id, created_time AS created_at, synced_at, base_type, table_key, own, link,
       map_from_entries(list_transform(coalesce(rules, []), lambda rule: (rule.target, [own[rule.source]]))) AS forced
FROM records
JOIN base_sources USING (base_id)
LEFT JOIN (SELECT base_id, list(overrides) AS rules FROM overrides GROUP BY base_id) USING (base_id)
