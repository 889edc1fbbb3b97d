WITH headers AS (
    SELECT DISTINCT workbook_id, phase, as_of_date, col_index, col_name FROM tracker_cells
), days AS (
    SELECT *, lag(as_of_date) OVER (PARTITION BY workbook_id, phase ORDER BY as_of_date) AS previous_date
    FROM (SELECT DISTINCT workbook_id, phase, as_of_date FROM headers)
), compared AS (
    SELECT workbook_id, phase, d.as_of_date, col_index, previous_date,
           max(col_name) FILTER (h.as_of_date = previous_date) AS old_name,
           max(col_name) FILTER (h.as_of_date = d.as_of_date) AS new_name
    FROM days AS d JOIN headers AS h USING (workbook_id, phase)
    WHERE previous_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN old_name IS NULL THEN 'added' WHEN new_name IS NULL THEN 'removed' ELSE 'renamed' END AS change
FROM compared
WHERE old_name IS DISTINCT FROM new_name
