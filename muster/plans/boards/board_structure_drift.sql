WITH days AS (
    SELECT project_gid, as_of_date, lag(as_of_date) OVER (PARTITION BY project_gid ORDER BY as_of_date) AS before
    FROM board_structure_snapshots
), facts AS (
    SELECT project_gid, as_of_date, 'section' AS kind, section.gid AS item, first(section.name ORDER BY place) AS text
    FROM board_structure_snapshots, unnest(sections) WITH ORDINALITY AS listed(section, place)
    WHERE section.gid IS NOT NULL
    GROUP BY ALL
    UNION
    SELECT project_gid, as_of_date, 'field', name, name
    FROM board_structure_snapshots, unnest(custom_field_names) AS listed(name)
    UNION
    SELECT project_gid, as_of_date, 'board', project_gid, project_name FROM board_structure_snapshots
    UNION
    SELECT project_gid, as_of_date, 'archived', project_gid, CAST(archived AS VARCHAR) FROM board_structure_snapshots
), compared AS (
    SELECT project_gid, d.as_of_date, kind, item,
           bool_or(f.as_of_date = before) AS was_there, bool_or(f.as_of_date = d.as_of_date) AS is_there,
           max(text) FILTER (f.as_of_date = before) AS old_value,
           max(text) FILTER (f.as_of_date = d.as_of_date) AS new_value
    FROM days AS d JOIN facts AS f USING (project_gid)
    WHERE before IS NOT NULL
    GROUP BY ALL
)
SELECT project_gid, as_of_date,
       kind || CASE WHEN NOT was_there THEN '_added' WHEN NOT is_there THEN '_removed'
                    WHEN kind = 'archived' THEN '_changed' ELSE '_renamed' END AS change,
       item, old_value, new_value
FROM compared
WHERE was_there <> is_there OR old_value IS DISTINCT FROM new_value
