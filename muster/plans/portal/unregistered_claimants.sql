SELECT state, email, count(*) AS shift_count, count(*) FILTER (is_upcoming) AS upcoming_shift_count,
       CASE WHEN EXISTS (FROM ranked_accounts AS a WHERE a.state = s.state AND a.person = s.email) THEN 'left_portal'
            WHEN EXISTS (FROM ranked_accounts AS a WHERE a.person = s.email) THEN 'other_state'
            ELSE 'never_registered' END AS reason
FROM shift_signups AS s ANTI JOIN users_current USING (state, email)
WHERE email IS NOT NULL
GROUP BY state, email
