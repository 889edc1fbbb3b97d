WITH feeds(feed, expected) AS (VALUES
    ('users', ['id', 'email', 'join_date', 'phone_number', 'first_name', 'last_name', 'county', 'zip_code',
               'source_code', 'regional_admin', 'shifted', 'training', 'role']),
    ('shift_volunteers', ['shift_id', 'inserted_at', 'date', 'start_time', 'end_time', 'timezone', 'locations',
                          'county', 'first_name', 'last_name', 'phone_number', 'email', 'role', 'source']),
    ('state_shifts', ['id', 'date', 'start_time', 'end_time', 'locations_string', 'volunteers', 'filled'])
), headers AS (
    SELECT feed, state, pulled_at,
           flatten(list(list_filter(expected, lambda name: NOT list_contains(lines[1], name)))) AS missing,
           flatten(list(list_filter(lines[1], lambda name: NOT list_contains(expected, name)))) AS extra
    FROM page_lines JOIN feeds USING (feed)
    GROUP BY feed, state, pulled_at
), ids AS (
    SELECT feed, state, pulled_at, count(*) AS records, count(tidy(csv[expected[1]])) AS given,
           count(read_integer(csv[expected[1]])) AS readable
    FROM pulled_records JOIN feeds USING (feed)
    GROUP BY feed, state, pulled_at
), page_counts AS (
    SELECT feed, state, pulled_at, count(*) AS pages, count(error) AS failed_pages
    FROM portal_pulls JOIN feeds USING (feed)
    GROUP BY feed, state, pulled_at
)
SELECT page_counts.*, coalesce(records, 0) AS records,
       list_sort(list_distinct(coalesce(missing, []))) AS missing_columns,
       list_sort(list_distinct(coalesce(extra, []))) AS extra_columns,
       coalesce(ids.records - given, 0) AS blank_ids, coalesce(given - readable, 0) AS unreadable_ids
FROM page_counts
LEFT JOIN headers USING (feed, state, pulled_at)
LEFT JOIN ids USING (feed, state, pulled_at)
