WITH routed(kind, extract_key, id) AS (
    SELECT unnest(['state_users', 'source_users', 'all_users']), unnest([state, coalesce(source_code, ''), 'all']), id
    FROM pulled_users WHERE is_newest
    UNION ALL
    SELECT unnest(['state_claims', 'all_claims']), unnest([state, 'all']), shift_id FROM pulled_claims WHERE is_newest
    UNION ALL
    SELECT 'state_shifts', state, read_integer(csv['id']) FROM pulled_records WHERE feed = 'state_shifts' AND is_newest
)
SELECT kind, extract_key, count(*) AS row_count, count(DISTINCT id) AS distinct_ids FROM routed GROUP BY ALL
