WITH sections AS (
    SELECT as_of_date, state, path, section,
           row_number() OVER (PARTITION BY page_id ORDER BY section_no) AS position,
           list_transform(regexp_extract_all(section, '(?s)<p[ >].*?</p>'), lambda p: html_text(p)) AS lines
    FROM kept_pages,
         unnest(regexp_extract_all(html, '(?s)<section.*?</section>')) WITH ORDINALITY AS found(section, section_no)
    WHERE regexp_full_match(path, '/trainings/\d+/attendees(/\d+)?')
      AND contains(section, 'phx-click="cancel_registration"')
), labelled AS (
    SELECT *, list_transform(list_filter(lines, lambda line: strpos(line, ':') > 1), lambda line: {
               label: lower(trimmed(split_part(line, ':', 1))),
               value: tidy(substr(line, strpos(line, ':') + 1))}) AS pairs
    FROM sections
)
SELECT as_of_date, state, CAST(split_part(path, '/', 3) AS BIGINT) AS training_id,
       try_cast(split_part(path, '/', 5) AS BIGINT) AS schedule_id, CAST(position AS INTEGER) AS position,
       read_integer(regexp_extract(regexp_extract(section, '<[^>]*phx-click="cancel_registration"[^>]*>'),
                                   'phx-value-id="([^"]*)"', 1)) AS registration_id,
       list_filter(pairs, lambda p: p.label = 'email')[-1].value AS email,
       list_filter(pairs, lambda p: p.label = 'role')[-1].value AS role,
       upper(list_filter(pairs, lambda p: p.label = 'status')[-1].value) AS status,
       upper(list_filter(pairs, lambda p: p.label = 'attended')[-1].value) AS attended,
       read_date(left(list_filter(pairs, lambda p: p.label = 'date')[-1].value, 10)) AS session_date,
       read_time(list_filter(pairs, lambda p: p.label = 'start time')[-1].value) AS start_time,
       read_time(list_filter(pairs, lambda p: p.label = 'end time')[-1].value) AS end_time,
       read_wall_clock(list_filter(pairs, lambda p: p.label = 'sign up date')[-1].value) AS signup_date
FROM labelled
