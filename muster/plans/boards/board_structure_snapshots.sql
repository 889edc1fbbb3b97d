SELECT as_of_date, project_gid, doc ->> 'name' AS project_name, state, workspace_gid,
       doc ->> '$.team.name' AS team_name, doc ->> '$.owner.name' AS owner_name,
       coalesce(CAST(doc -> 'archived' AS VARCHAR) = 'true', false) AS archived,
       read_timestamp(doc ->> 'created_at') AS project_created_at,
       read_timestamp(doc ->> 'modified_at') AS project_modified_at, tidy(doc ->> 'notes') AS project_notes,
       list_transform(json_extract(doc, '$.sections[*]'), lambda s: {gid: s ->> 'gid', name: s ->> 'name'}) AS sections,
       list_filter(doc ->> '$.sections[*].name', lambda text: text <> '') AS section_names,
       list_filter(doc ->> '$.custom_field_settings[*].custom_field.name', lambda text: text IS NOT NULL)
           AS custom_field_names,
       len(json_extract(doc, '$.custom_field_settings[*]')) AS n_custom_fields
FROM kept_captures
WHERE enabled AND resource_type = 'project' AND gid = project_gid
