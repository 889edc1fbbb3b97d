WITH records AS (
    SELECT base_key, record_id, norm_email(key) AS email, trimmed(key) AS spelling,
           list_sort(list_distinct(flatten(list(text ->> '$[*]')))) AS links
    FROM destination_keys
    LEFT JOIN (FROM record_members WHERE kind = 'array' AND field_name IN ('Field Reports', 'Checklist Submissions'))
        USING (base_id, table_name, record_id, synced_at)
    WHERE is_current AND tidy(key) IS NOT NULL
    GROUP BY base_key, record_id, key
)
SELECT base_key, email, list(record_id ORDER BY record_id) AS record_ids, count(DISTINCT spelling) AS spellings,
       spellings < count(*) AS has_exact_duplicate, list_sort(list_distinct(flatten(list(links)))) AS merged_links,
       count(DISTINCT links) > 1 AS links_differ
FROM records
GROUP BY base_key, email
HAVING count(*) > 1
