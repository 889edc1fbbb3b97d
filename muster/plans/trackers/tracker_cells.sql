WITH landed AS (
    SELECT workbook_id, as_of_date, max(synced_at) AS synced_at
    FROM tracker_layout_checks
    WHERE status = 'ok'
    GROUP BY ALL
), sheet_columns AS (
    SELECT workbook_id, synced_at, phase, place, col_name,
           list_filter(g.cells[:place], lambda label: label IS NOT NULL)[-1] AS col_group
    FROM (SELECT * EXCLUDE (cells), unnest(cells) AS col_name, generate_subscripts(cells, 1) AS place
          FROM phase_rows WHERE row_no = 3)
    LEFT JOIN (FROM phase_rows WHERE row_no = 2) AS g USING (workbook_id, synced_at, phase)
    WHERE place > 2 AND col_name IS NOT NULL
)
SELECT workbook_id, as_of_date, phase, tab AS sheet_tab, CAST(row_no AS BIGINT) AS sheet_row,
       cells[1] AS state_name_raw, cells[2] AS state_abbrev_raw, place - 1 AS col_index, col_group, col_name,
       cells[place] AS cell_value, synced_at
FROM phase_rows
JOIN landed USING (workbook_id, synced_at)
JOIN sheet_columns USING (workbook_id, synced_at, phase)
WHERE row_no >= 4 AND cells[1] IS NOT NULL
