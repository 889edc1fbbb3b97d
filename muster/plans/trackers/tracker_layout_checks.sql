WITH tabs AS (
    SELECT workbook_id, synced_at, phase, max(row_no) AS last_row,
           count(*) FILTER (row_no = 3 AND lower(cells[1]) = 'state') > 0 AS header_ok,
           count(*) FILTER (row_no = 3 AND list_count(cells[3:]) > 0) > 0 AS has_columns,
           count(DISTINCT cells[1]) FILTER (row_no >= 4) AS states
    FROM phase_rows
    GROUP BY ALL
)
SELECT workbook_id, synced_at, CAST(timezone('America/New_York', synced_at) AS DATE) AS as_of_date,
       CASE WHEN count(phase) < 2 THEN 'missing_tab' WHEN min(last_row) < 4 THEN 'too_few_rows'
            WHEN NOT bool_and(header_ok) THEN 'bad_header'
            WHEN NOT bool_or(has_columns AND states > 0) THEN 'empty' ELSE 'ok' END AS status,
       coalesce(max(states) FILTER (phase = 'general'), 0) AS general_states,
       coalesce(max(states) FILTER (phase = 'primary'), 0) AS primary_states,
       status = 'ok' AND (general_states <> 51 OR primary_states <> 51) AS count_warning
FROM (SELECT DISTINCT workbook_id, synced_at FROM tracker_rows)
LEFT JOIN tabs USING (workbook_id, synced_at)
GROUP BY workbook_id, synced_at
