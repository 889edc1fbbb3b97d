WITH RECURSIVE captured AS (
    SELECT base_id, base_key, t.name AS table_name, safe_name(t.name) AS table_key, t.fields
    FROM base_sources, unnest(table_schemas) WITH ORDINALITY AS listed(t, table_no)
    WHERE enabled AND list_contains(exclude_tables, t.name) IS NOT TRUE
    QUALIFY table_no = max(table_no) OVER (PARTITION BY base_id, table_key)
), naming AS (
    SELECT *, list_transform(fields, lambda f: safe_name(f.name)) AS stems, CAST([] AS VARCHAR[]) AS taken
    FROM captured
    UNION ALL
    SELECT * REPLACE (list_append(taken, list_filter(
               list_transform(range(1, len(taken) + 2), lambda n: stems[len(taken) + 1] || if(n = 1, '', '_' || n)),
               lambda candidate: NOT list_contains(taken, candidate))[1]) AS taken)
    FROM naming
    WHERE len(taken) < len(fields)
)
SELECT base_id, table_name, table_key, base_key || '__' || table_key AS typed_table,
       CAST(len(taken) AS INTEGER) AS position, fields[position].name AS field_name, taken[-1] AS column_name,
       CASE WHEN fields[position].type IN ('number', 'currency', 'percent', 'duration') THEN 'double'
            WHEN fields[position].type IN ('autoNumber', 'count', 'rating') THEN 'bigint'
            WHEN fields[position].type = 'checkbox' THEN 'boolean'
            WHEN fields[position].type IN ('date', 'dateTime', 'createdTime', 'lastModifiedTime') THEN 'timestamp'
            ELSE 'string' END AS planned_type
FROM naming
WHERE len(taken) > 0
