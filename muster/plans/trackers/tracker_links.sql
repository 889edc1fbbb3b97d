WITH lines AS (
    SELECT *, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, string_split(reveal(cell_value), chr(10)) AS parts FROM current_tracker_cells)
)
SELECT workbook_id, phase, sheet_row, col_index,
       CAST(row_number() OVER (PARTITION BY workbook_id, phase, sheet_row, col_index ORDER BY line_no)
            AS INTEGER) AS link_no,
       col_name, tidy(rtrim(trimmed(regexp_replace(line, 'https?://\S+', '', 'g')), ':-–—')) AS link_label,
       regexp_replace(regexp_extract(line, 'https?://\S+'), '[\x29.,;”]+$', '') AS url
FROM lines
WHERE regexp_matches(line, 'https?://\S')
