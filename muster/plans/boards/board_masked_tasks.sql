WITH masked AS (
    SELECT *,
           list_transform([task_name, assignee_name], lambda name: array_to_string(list_transform(
               string_split(squeeze(name), ' '), lambda word: word[1] || repeat('.', length(word) - 1)), ' ')) AS names,
           list_transform([parsed_email, assignee_email, notes_residual], lambda text: regexp_replace(
               text, '(?:([\pL\pN_.+-]{2})[\pL\pN_.+-]*@|([\pL\pN_.+-]@))[\pL\pN_.-]+', '\1\2***@***', 'g')) AS texts
    FROM board_tasks
)
SELECT as_of_date, project_gid, task_gid, state, stage, names[1] AS task_name, names[2] AS assignee_name,
       texts[1] AS parsed_email, texts[2] AS assignee_email, texts[3] AS notes_residual,
       '***' || right(parsed_phone, 2) AS parsed_phone
FROM masked
