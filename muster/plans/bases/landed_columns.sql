SELECT typed_table, column_name,
       CASE WHEN p.planned_type <> 'timestamp' AND NOT bool_and(suits) THEN 'string' ELSE p.planned_type END
           AS landed_type,
       count(record_id) AS row_count, count(text) FILTER (suits OR p.planned_type <> 'timestamp') AS non_null,
       count(*) FILTER (NOT suits) AS misfits
FROM base_column_plan AS p LEFT JOIN current_cells USING (typed_table, column_name)
GROUP BY typed_table, column_name, p.planned_type
