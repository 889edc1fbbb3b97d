WITH volunteers AS (
    SELECT r.state, r.base_key, r.base_id, r.record_id, r.created_at, r.synced_at,
           norm_email(coalesce(r.forced['shifted_volunteers.email'], [r.own['email']])[1]) AS email,
           coalesce(r.forced['shifted_volunteers.email_raw'], [r.own['email']])[1] AS email_raw,
           coalesce(r.forced['shifted_volunteers.first_name'], [r.own['first_name']])[1] AS first_name,
           coalesce(r.forced['shifted_volunteers.last_name'], [r.own['last_name']])[1] AS last_name,
           coalesce(r.forced['shifted_volunteers.full_name'], [r.own['full_name']])[1] AS full_name,
           norm_phone(coalesce(r.forced['shifted_volunteers.phone'], [r.own['phone_number']])[1]) AS phone,
           coalesce(r.forced['shifted_volunteers.county'], [r.own['county']])[1] AS county,
           coalesce(r.forced['shifted_volunteers.zip_code'], [r.own['zip']])[1] AS zip_code,
           coalesce(r.forced['shifted_volunteers.unique_id'], [r.own['unique_id_column']])[1] AS unique_id
    FROM current_records AS r
    WHERE r.base_type = 'field_report' AND r.table_key = 'shifted_volunteers'
)
SELECT *, EXISTS (FROM users_current AS u WHERE u.state = v.state AND u.email = v.email) AS in_portal
FROM volunteers AS v
