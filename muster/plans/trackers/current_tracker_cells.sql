SELECT * FROM tracker_cells QUALIFY as_of_date = max(as_of_date) OVER (PARTITION BY workbook_id, phase)
