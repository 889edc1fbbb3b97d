SELECT workbook_id, as_of_date, phase, col_name, count(DISTINCT col_index) AS sheet_columns, count(*) AS cells,
       count(cell_value) AS filled_cells, count(DISTINCT state_name_raw) AS states,
       count(DISTINCT state_name_raw) FILTER (cell_value IS NOT NULL) AS states_filled
FROM tracker_cells
GROUP BY ALL
