WITH claims AS (
    SELECT state, norm_email(csv['email']) AS email
    FROM pulled_records
    WHERE feed = 'shift_volunteers' AND is_newest AND csv['date'] LIKE '2025%'
)
SELECT state, count(*) AS claim_rows, count(*) - count(email) AS rows_without_email,
       count(DISTINCT email) AS volunteers
FROM claims
GROUP BY state
UNION ALL
SELECT 'ALL', count(*), count(*) - count(email), count(DISTINCT email) FROM claims
