WITH tasks AS (
    SELECT *, gid AS task_gid,
           list_filter(json_extract(doc, '$.memberships[*]'), lambda m: (m ->> '$.project.gid') = project_gid)[1] AS own
    FROM kept_captures
    WHERE enabled AND resource_type = 'task'
)
SELECT as_of_date, task_gid, project_gid, project_name, t.state, tidy(doc ->> 'name') AS task_name,
       own ->> '$.section.name' AS stage, own ->> '$.section.gid' AS stage_gid,
       CASE WHEN stage IS NOT NULL THEN CAST(list_position(t.stage_order, stage) AS BIGINT) - 1 END AS stage_order,
       coalesce(array_to_string(list_sort(list_filter(doc ->> '$.tags[*].name', lambda tag: tag <> '')), ', '), '')
           AS source_tags,
       parsed_email, email_source, parsed_email IS NOT NULL AS notes_had_email, parsed_phone, phone_source,
       notes_residual, doc ->> '$.assignee.name' AS assignee_name,
       norm_email(doc ->> '$.assignee.email') AS assignee_email,
       coalesce(CAST(doc -> 'completed' AS VARCHAR) = 'true', false) AS completed,
       read_timestamp(doc ->> 'completed_at') AS completed_at, read_date(doc ->> 'due_on') AS due_on,
       read_date(doc ->> 'start_on') AS start_on, read_integer(doc ->> 'num_subtasks') AS num_subtasks,
       read_timestamp(doc ->> 'created_at') AS task_created_at,
       read_timestamp(doc ->> 'modified_at') AS task_modified_at,
       coalesce(doc ->> 'custom_fields', '[]') AS custom_fields_json, doc ->> 'permalink_url' AS permalink_url
FROM tasks AS t
JOIN board_contacts USING (as_of_date, project_gid, task_gid)
LEFT JOIN board_structure_snapshots USING (as_of_date, project_gid)
