WITH members(state, part) AS (
    SELECT code, 'standard' FROM us_states
    UNION SELECT state, 'users' FROM user_snapshots
    UNION SELECT state, 'shifts' FROM shift_snapshots
    UNION SELECT state, 'target' FROM upsert_targets
    UNION SELECT state, 'board' FROM board_sources WHERE enabled AND project_kind = 'volunteer_pipeline'
    UNION SELECT target_key, 'export' FROM export_targets WHERE enabled AND target_type = 'state'
)
SELECT state, bool_or(part = 'standard') AS is_standard, bool_or(part = 'users') AS has_users,
       bool_or(part = 'shifts') AS has_shifts, bool_or(part = 'target') AS has_upsert_target,
       bool_or(part = 'board') AS has_board, bool_or(part = 'export') AS has_export,
       has_users AND NOT has_export AS users_not_exported, has_upsert_target AND NOT has_shifts AS target_without_shifts
FROM members
GROUP BY state
