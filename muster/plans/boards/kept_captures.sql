-- The objects of each registered board's last capture of each day.
SELECT DISTINCT as_of_date, resource_type, gid, valid_json(payload) AS doc, board_sources.*
FROM board_captures JOIN board_sources USING (project_gid)
QUALIFY captured_at = max(captured_at) OVER (PARTITION BY project_gid, as_of_date)
