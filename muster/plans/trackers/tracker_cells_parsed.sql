WITH cell_links AS (
    SELECT workbook_id, phase, sheet_row, col_index, list({link_label: link_label, url: url} ORDER BY link_no) AS found
    FROM tracker_links
    GROUP BY ALL
), texts AS (
    SELECT *, tidy(reveal(cell_value)) AS cell_text FROM current_tracker_cells
)
SELECT workbook_id, phase, sheet_row, col_index, as_of_date, s.state, col_name, col_group, cell_text,
       nullif(upper(regexp_extract(cell_text, '(?i)^(YES|NO|N/A|NA|PARTIAL|UNCLEAR|TBD)[\s\pZ]*([-–—:\x28]|$)', 1)), '')
           AS verdict_token,
       coalesce(found, []) AS links, len(links) AS link_count, found[1].url AS primary_url,
       nullif(array_to_string(list_filter(
           list_transform(string_split(cell_text, chr(10)), lambda line: trimmed(line)),
           lambda line: line <> '' AND NOT regexp_matches(line, 'https?://\S')), ' | '), '') AS note
FROM texts AS c
LEFT JOIN cell_links USING (workbook_id, phase, sheet_row, col_index)
JOIN tracker_state_codes AS s
  ON s.state_name_raw = c.state_name_raw AND s.state_abbrev_raw IS NOT DISTINCT FROM c.state_abbrev_raw
