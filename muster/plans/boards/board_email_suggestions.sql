SELECT project_gid, task_gid, t.state, full_name, count(DISTINCT norm_email(u.email)) AS namesakes,
       CASE WHEN namesakes = 1 THEN min(norm_email(u.email)) END AS suggested_email
FROM board_current AS t
LEFT JOIN latest_users AS u
  ON u.state = t.state AND lower(squeeze(tidy(u.first_name) || ' ' || tidy(u.last_name))) = lower(squeeze(full_name))
WHERE t.email IS NULL
GROUP BY project_gid, task_gid, t.state, full_name
