SELECT state, parsed_email AS email, parsed_email AS email_raw, parsed_phone AS phone, task_name AS full_name,
       regexp_extract(task_name, '^\S+') AS first_name, tidy(substr(task_name, length(first_name) + 1)) AS last_name,
       stage, stage_order, source_tags, notes_had_email, email_source, phone_source, completed AS task_completed,
       due_on, task_created_at AS added_to_board_at, task_modified_at AS board_modified_at,
       assignee_name AS staff_assignee, board_name, project_gid, project_name, task_gid, permalink_url, as_of_date
FROM (SELECT * FROM volunteer_tasks QUALIFY as_of_date = max(as_of_date) OVER (PARTITION BY project_gid))
QUALIFY row_number() OVER (PARTITION BY as_of_date, task_gid ORDER BY task_modified_at DESC, project_gid DESC) = 1
