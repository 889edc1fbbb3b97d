SELECT workbook_id, synced_at, tab, row_no, list_transform(cells, lambda cell: tidy(cell)) AS cells,
       CASE tab WHEN 'Infrastructure (General)' THEN 'general' ELSE 'primary' END AS phase
FROM tracker_rows
WHERE tab IN ('Infrastructure (General)', 'Infrastructure (Primary)')
