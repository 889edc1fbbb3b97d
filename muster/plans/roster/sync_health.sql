WITH days(source, scope, latest_sync, latest_as_of, row_count) AS (
    SELECT 'base', base_key || '__' || safe_name(table_name), max(synced_at), as_of_date, count(DISTINCT record_id)
    FROM base_records JOIN base_sources USING (base_id) GROUP BY ALL
    UNION ALL
    SELECT 'tracker', workbook_id || '__' || phase, max(synced_at), as_of_date, count(*) FROM tracker_cells GROUP BY ALL
    UNION ALL
    SELECT 'board', state || '__' || project_gid, NULL, as_of_date, count(*)
    FROM kept_captures WHERE resource_type = 'task' GROUP BY ALL
    UNION ALL
    SELECT 'portal_users', state, NULL, as_of_date, count(DISTINCT u) FROM user_snapshots AS u GROUP BY ALL
    UNION ALL
    SELECT 'portal_shifts', state, NULL, as_of_date, count(DISTINCT s) FROM shift_snapshots AS s GROUP BY ALL
)
SELECT *, DATE '2026-10-20' - latest_as_of AS staleness_days, staleness_days <= 1 AS is_fresh
FROM days
QUALIFY latest_as_of = max(latest_as_of) OVER (PARTITION BY source, scope)
