SELECT as_of_date, project_gid, k.state, count(task_gid) AS tasks, count(parsed_email) AS with_email,
       tasks - with_email AS without_email, count(DISTINCT parsed_email) AS distinct_emails,
       count(parsed_phone) AS with_phone, count(notes_residual) AS with_residual,
       tasks - count(stage_order) AS unranked_tasks,
       list_sort(list_distinct(coalesce(list(stage) FILTER (stage_order IS NULL), []))) AS unranked_stages
FROM (SELECT DISTINCT as_of_date, project_gid, state FROM kept_captures WHERE enabled) AS k
LEFT JOIN board_tasks USING (as_of_date, project_gid)
GROUP BY as_of_date, project_gid, k.state
