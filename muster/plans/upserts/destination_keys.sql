-- The key of every destination record in every run.
SELECT t.base_key, r.base_id, r.table_name, r.record_id, r.synced_at, m.text AS key,
       r.synced_at = (SELECT max(synced_at) FROM base_records AS b WHERE b.base_id = r.base_id) AS is_current
FROM upsert_targets AS t
JOIN (SELECT DISTINCT * FROM base_records) AS r USING (base_id, table_name)
LEFT JOIN (FROM record_members WHERE kind = 'string') AS m
  ON m.base_id = r.base_id AND m.table_name = r.table_name AND m.record_id = r.record_id
 AND m.synced_at = r.synced_at AND m.field_name = t.key_field
