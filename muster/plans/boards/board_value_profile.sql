SELECT *, count(*) AS tasks
FROM (
    SELECT as_of_date, project_gid,
           unnest(['stage', 'stage_order', 'email_source', 'phone_source', 'source_tags', 'notes_had_email'])
               AS column_name,
           unnest([stage, CAST(stage_order AS VARCHAR), email_source, phone_source, source_tags,
                   CAST(notes_had_email AS VARCHAR)]) AS value
    FROM board_tasks
)
GROUP BY ALL
