SELECT t.*, b.name AS board_name
FROM board_tasks AS t JOIN board_sources AS b USING (project_gid)
WHERE b.project_kind = 'volunteer_pipeline'
