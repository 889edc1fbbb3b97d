WITH list_rows AS (
    SELECT as_of_date, state, page_id, row_no,
           regexp_extract(tr, '(?s)<a [^>]*href="[^"]*/trainings/(\d*)[^>]*>(.*?)</a>', ['id', 'name']) AS link,
           regexp_extract_all(tr, '(?s)<td[^>]*>(.*?)</td>', 1) AS cells
    FROM kept_pages,
         unnest(regexp_extract_all(regexp_extract(html, '(?s)<tbody.*'), '(?s)<tr.*?</tr>'))
             WITH ORDINALITY AS body(tr, row_no)
    WHERE regexp_full_match(path, '/trainings(\?page=\d+)?')
), listed AS (
    SELECT as_of_date, state, read_integer(link.id) AS training_id,
           nullif(html_text(link.name), '') AS training_name, nullif(html_text(cells[5]), '') AS training_status,
           read_integer(html_text(cells[6])) AS listed_total
    FROM list_rows
    WHERE link.id <> ''
    QUALIFY row_number() OVER (PARTITION BY as_of_date, state, training_id ORDER BY page_id DESC, row_no) = 1
), shown AS (
    SELECT as_of_date, state, path,
           list_transform(regexp_extract_all(html, '(?s)<dt.*?</dd>'), lambda pair: {
               label: lower(html_text(split_part(pair, '</dt>', 1))),
               value: nullif(html_text(regexp_extract(pair, '(?s)<dd.*')), '')}) AS terms,
           regexp_extract_all(html, 'href="[^"]*/attendees/(\d+)', 1) AS sessions
    FROM kept_pages
    WHERE html IS NOT NULL AND regexp_full_match(path, '/trainings/\d+')
)
SELECT l.*, s.path IS NOT NULL AS has_show_page,
       read_integer(list_filter(terms, lambda term: term.label = 'role id')[-1].value) AS role_id,
       list_filter(terms, lambda term: term.label = 'host email')[-1].value AS host_email,
       list_filter(terms, lambda term: term.label = 'quiz link')[-1].value AS quiz_link,
       list_sort(list_distinct(CAST(coalesce(sessions, []) AS BIGINT[]))) AS schedule_ids
FROM listed AS l
LEFT JOIN shown AS s ON s.as_of_date = l.as_of_date AND s.state = l.state AND s.path = '/trainings/' || training_id
