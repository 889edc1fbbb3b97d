-- Every CSV record as a map from its page's column names to its fields.
SELECT judged_pulls.*, map(header, list_resize(fields, len(header))) AS csv
FROM (SELECT feed, state, pulled_at, lines[1] AS header, unnest(lines[2:]) AS fields FROM page_lines)
JOIN judged_pulls USING (feed, state, pulled_at)
