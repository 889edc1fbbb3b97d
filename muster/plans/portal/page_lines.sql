-- The pages that hold CSV, each as a list of lines that are lists of fields.
SELECT page_id, feed, state, pulled_at,
       list_transform(regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n])+'), lambda line:
           list_transform(regexp_extract_all(',' || line, ',((?:"[^"]*"|[^",])*)', 1), lambda field:
               CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END)) AS lines
FROM portal_pulls
WHERE error IS NULL AND body <> '' AND body[1] <> '{'
