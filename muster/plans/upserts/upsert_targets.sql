SELECT base_key, base_id, state, upsert_table AS table_name, valid_json(field_map_overrides) AS overrides,
       coalesce(overrides ->> 'email', 'Email') AS key_field
FROM base_sources
WHERE upsert_enabled AND upsert_table IS NOT NULL
