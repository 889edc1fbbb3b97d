-- The two emails together are non-null exactly for a matched pair.
SELECT coalesce(o.state, n.state) AS state, count(o.email || n.email) AS matched,
       count(*) FILTER (n.email IS NULL) AS only_old, count(*) FILTER (o.email IS NULL) AS only_new,
       count(o.email || n.email) FILTER (o.id IS DISTINCT FROM n.portal_id) AS changed_id,
       count(o.email || n.email) FILTER (o.email IS DISTINCT FROM n.email) AS changed_email,
       count(o.email || n.email) FILTER (o.first_name IS DISTINCT FROM n.first_name) AS changed_first_name,
       count(o.email || n.email) FILTER (o.last_name IS DISTINCT FROM n.last_name) AS changed_last_name,
       count(o.email || n.email) FILTER (o.phone_number IS DISTINCT FROM n.phone) AS changed_phone_number,
       count(o.email || n.email) FILTER (o.county IS DISTINCT FROM n.county) AS changed_county,
       count(o.email || n.email) FILTER (o.zip_code IS DISTINCT FROM n.zip_code) AS changed_zip_code,
       count(o.email || n.email) FILTER (o.join_date IS DISTINCT FROM utc_date(n.joined_at)) AS changed_join_date,
       count(o.email || n.email) FILTER (o.source_code IS DISTINCT FROM n.source_code) AS changed_source_code,
       count(o.email || n.email) FILTER (o.role IS DISTINCT FROM n.role) AS changed_role,
       count(o.email || n.email) FILTER (o.training IS DISTINCT FROM n.training) AS changed_training,
       count(o.email || n.email) FILTER (o.shift_count IS DISTINCT FROM n.shift_count) AS changed_shift_count,
       count(o.email || n.email) FILTER (o.upcoming_shift_count IS DISTINCT FROM n.upcoming_shift_count)
           AS changed_upcoming_shift_count,
       count(o.email || n.email) FILTER ((o.active = 'Y') IS DISTINCT FROM n.is_active) AS changed_active
FROM export_roster AS o FULL JOIN volunteer_roster AS n ON n.state = o.state AND n.email = lower(o.email)
GROUP BY 1
