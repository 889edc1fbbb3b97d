WITH sizes AS (
    SELECT 'portal_users' AS source, state, as_of_date, count(*) AS n, count(DISTINCT u) AS different
    FROM user_snapshots AS u GROUP BY ALL
    UNION ALL
    SELECT 'portal_shifts', state, as_of_date, count(*), count(DISTINCT s) FROM shift_snapshots AS s GROUP BY ALL
), filled AS (
    SELECT source, state, as_of_date, coalesce(n, 0) AS row_count, coalesce(different, 0) AS distinct_rows,
           lag(as_of_date) OVER days AS prior_date, coalesce(lag(n) OVER days, 0) AS prior_rows
    FROM (SELECT DISTINCT source, state FROM sizes)
    JOIN (SELECT DISTINCT source, as_of_date FROM sizes) USING (source)
    LEFT JOIN sizes USING (source, state, as_of_date)
    WINDOW days AS (PARTITION BY source, state ORDER BY as_of_date)
)
SELECT *, CASE WHEN row_count > 0 THEN 'ok' WHEN prior_rows > 0 THEN 'regressed' ELSE 'empty' END AS status
FROM filled
