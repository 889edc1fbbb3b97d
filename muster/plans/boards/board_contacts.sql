WITH notes AS (
    SELECT *, trimmed(coalesce(doc ->> 'notes', '')) AS text,
           regexp_extract(text, '[\pL\pN_.+-]+@[\pL\pN_-]+\.[\pL\pN_.-]*[\pL\pN_]') AS note_email,
           trimmed(regexp_replace(text, regexp_escape(note_email), '')) AS rest,
           regexp_extract(rest, '\+?\p{Nd}[\p{Nd}\-.()\s\pZ]{8,}\p{Nd}') AS note_phone,
           json_extract(doc, '$.custom_fields[*]') AS custom_fields
    FROM kept_captures
    WHERE enabled AND resource_type = 'task'
), found AS (
    SELECT *,
           norm_email(list_filter(custom_fields, lambda f: email_field_name <> ''
               AND lower(trimmed(f ->> 'name')) = lower(trimmed(email_field_name)))[1] ->> 'display_value')
               AS field_email,
           norm_phone(list_filter(custom_fields, lambda f: phone_field_name <> ''
               AND lower(trimmed(f ->> 'name')) = lower(trimmed(phone_field_name)))[1] ->> 'display_value')
               AS field_phone,
           CASE WHEN email_from_notes THEN norm_email(note_email) END AS noted_email,
           CASE WHEN phone_from_notes THEN norm_phone(note_phone) END AS noted_phone
    FROM notes
)
SELECT as_of_date, project_gid, gid AS task_gid, coalesce(field_email, noted_email) AS parsed_email,
       CASE WHEN field_email IS NOT NULL THEN 'custom_field' WHEN noted_email IS NOT NULL THEN 'notes' END
           AS email_source,
       coalesce(field_phone, noted_phone) AS parsed_phone,
       CASE WHEN field_phone IS NOT NULL THEN 'custom_field' WHEN noted_phone IS NOT NULL THEN 'notes' END
           AS phone_source,
       tidy(regexp_replace(rest, regexp_escape(note_phone), '')) AS notes_residual
FROM found
