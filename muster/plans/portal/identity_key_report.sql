WITH accounts AS (
    SELECT DISTINCT *, norm_email(email) AS person FROM latest_users
), keyed AS (
    SELECT state, count(DISTINCT email) FILTER (person IS NOT NULL) AS raw_emails,
           count(DISTINCT lower(email)) FILTER (person IS NOT NULL) AS lower_emails,
           count(DISTINCT person) AS normal_emails,
           count(*) FILTER (tidy(phone_number) IS NOT NULL
                            AND right(phone_number, 10) IS DISTINCT FROM norm_phone(phone_number)) AS phones_changed
    FROM accounts
    GROUP BY state
), claimed AS (
    SELECT state, email,
           bool_or(EXISTS (FROM accounts AS a WHERE a.state = s.state AND a.person = s.email)) AS by_normal,
           bool_or(EXISTS (FROM accounts AS a WHERE a.state = s.state AND a.email = s.email_raw)) AS by_raw
    FROM shift_signups AS s
    WHERE email IS NOT NULL
    GROUP BY state, email
)
SELECT keyed.*, count(email) AS claimants, count(*) FILTER (NOT by_normal) AS unmatched_normal,
       count(*) FILTER (NOT by_raw) AS unmatched_raw
FROM keyed LEFT JOIN claimed USING (state)
GROUP BY ALL
