WITH writes AS (
    SELECT base_key, coalesce(record_id, 'new:' || upsert_key) AS record_ref,
           if(action = 'insert', 'inserted', 'updated') AS outcome, min(email) AS email
    FROM upsert_plan
    WHERE action IN ('insert', 'update')
    GROUP BY ALL
), written AS (
    SELECT base_key, record_ref, outcome, field_name, to_json(v) ->> column_name AS value
    FROM writes JOIN field_maps USING (base_key) JOIN shift_volunteers_current AS v USING (state, email)
), standing AS (
    SELECT base_key, record_id AS record_ref, field_name, text AS value
    FROM destination_keys JOIN record_members USING (base_id, table_name, record_id, synced_at)
    WHERE is_current
)
SELECT * FROM written WHERE value <> ''
UNION ALL
SELECT base_key, record_ref, coalesce(outcome, 'untouched'), field_name, value
FROM standing
ANTI JOIN written USING (base_key, record_ref, field_name)
LEFT JOIN writes USING (base_key, record_ref)
WHERE value <> ''
