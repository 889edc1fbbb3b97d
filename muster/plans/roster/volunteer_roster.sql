WITH people AS (
    SELECT *, 'portal' AS source_system FROM roster_portal_people
    UNION ALL BY NAME
    SELECT *, 'self_add' AS source_system, true AS is_active, false AS is_bulk_upload,
           CAST([] AS VARCHAR[]) AS source_codes_ever
    FROM roster_self_adds
    UNION ALL BY NAME
    SELECT *, 'board' AS source_system, email AS email_raw, false AS is_bulk_upload FROM roster_board_people
), shifts AS (
    SELECT state, email, count(*) AS claims, count(*) FILTER (is_upcoming) AS upcoming,
           min(shift_date) AS first_shift_date, max(shift_date) AS latest_shift_date
    FROM shift_signups
    GROUP BY ALL
)
SELECT state, email, email_raw, first_name, last_name, phone, county, zip_code, role, source_code,
       source_codes_ever, training, joined_at,
       coalesce(joined_at >= TIMESTAMPTZ '2025-12-01 00:00:00+00', false) AS joined_this_cycle, is_bulk_upload,
       portal_id, portal_shifted_flag, coalesce(claims, 0) AS shift_count,
       coalesce(upcoming, 0) AS upcoming_shift_count, first_shift_date, latest_shift_date,
       source_system = 'portal' AS in_portal, source_system, is_active, first_seen_date, last_seen_date,
       portal_as_of_date
FROM people LEFT JOIN shifts USING (state, email)
