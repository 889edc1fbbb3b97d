WITH accounts AS (
    SELECT state, norm_email(email) AS email, lower(squeeze(tidy(first_name) || ' ' || tidy(last_name))) AS name
    FROM latest_users
), matched AS (
    SELECT project_gid, state, email,
           EXISTS (FROM accounts AS a WHERE a.email = t.email AND a.state = t.state) AS in_state,
           EXISTS (FROM accounts AS a WHERE a.email = t.email) AS anywhere,
           EXISTS (FROM shift_signups AS s WHERE s.email = t.email AND s.state = t.state) AS claims,
           EXISTS (FROM accounts AS a WHERE a.name = lower(squeeze(t.full_name)) AND a.state = t.state) AS by_name
    FROM board_current AS t
)
SELECT project_gid, state, count(*) AS tasks, count(email) AS with_email,
       count(*) FILTER (in_state) AS email_in_state, count(*) FILTER (anywhere) AS email_in_any_state,
       count(email) FILTER (NOT anywhere) AS email_unknown, count(*) FILTER (claims) AS with_claim,
       count(*) FILTER (by_name) AS name_in_state
FROM matched
GROUP BY ALL
