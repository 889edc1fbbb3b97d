WITH shown AS (
    SELECT *, coalesce(user__given_name, given_name_at_signup) AS first_name,
           coalesce(user__family_name, family_name_at_signup) AS last_name,
           list_filter(json_extract(valid_json(custom_field_values), '$[*]'),
                       lambda entry: (entry ->> 'custom_field_name') = 'Organization')[1] AS answer
    FROM event_signups
)
SELECT event_id, signup_id,
       row_number() OVER (PARTITION BY event_id ORDER BY utc_start_date NULLS FIRST, last_name NULLS FIRST,
                                                         first_name NULLS FIRST, signup_id) AS row_no,
       office_label(utc_start_date) AS session_et, timeslot_id, status, first_name, last_name,
       lower(trimmed(coalesce(user__email_address, email_at_signup))) AS email,
       coalesce(user__phone_number, phone_number_at_signup) AS phone,
       coalesce(user__postal_code, postal_code_at_signup) AS zip,
       CASE WHEN json_type(answer, 'text_value') NOT IN ('ARRAY', 'OBJECT') THEN answer ->> 'text_value' END
           AS organization,
       referrer__url AS web_referrer, office_label(utc_created_date) AS signed_up_et
FROM shown
