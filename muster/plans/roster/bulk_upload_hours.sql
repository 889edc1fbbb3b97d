SELECT state, utc_hour(joined_at) AS join_hour, count(*) AS people, count(*) >= 100 AS is_bulk_hour,
       count(*) FILTER (lower(source_code) = 'previous_years') AS previous_years_people,
       count(*) FILTER (is_active) AS still_active, min(joined_at) AS first_joined_at, max(joined_at) AS last_joined_at
FROM roster_portal_people
WHERE joined_at IS NOT NULL
GROUP BY 1, 2
