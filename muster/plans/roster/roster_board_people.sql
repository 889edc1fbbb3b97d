WITH kept AS (
    SELECT *, parsed_email AS email, nullif(lower(source_tags), '') AS source_code
    FROM volunteer_tasks
    WHERE parsed_email IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY as_of_date, task_gid ORDER BY task_modified_at DESC, project_gid DESC) = 1
), people AS (
    SELECT state, email, regexp_extract(task_name, '^\S+') AS first_name,
           tidy(substr(task_name, length(first_name) + 1)) AS last_name, parsed_phone AS phone, source_code,
           list_sort(list_distinct(list(source_code) OVER person)) AS source_codes_ever, task_created_at AS joined_at,
           as_of_date = max(as_of_date) OVER (PARTITION BY project_gid) AS is_active,
           min(as_of_date) OVER person AS first_seen_date, as_of_date AS last_seen_date
    FROM kept
    WINDOW person AS (PARTITION BY state, email)
    QUALIFY row_number() OVER (person ORDER BY as_of_date DESC, task_modified_at DESC, task_gid DESC) = 1
)
SELECT *
FROM people
ANTI JOIN roster_portal_people USING (state, email)
ANTI JOIN shifted_volunteers USING (state, email)
