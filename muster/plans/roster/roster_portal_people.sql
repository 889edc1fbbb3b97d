WITH ever AS (
    SELECT max(recency) AS recency, min(as_of_date) AS first_seen_date,
           list_sort(list_distinct(list(nullif(lower(source_code), '')))) AS source_codes_ever
    FROM ranked_accounts
    WHERE person IS NOT NULL
    GROUP BY state, person
), state_dates AS (
    SELECT state, max(as_of_date) AS portal_as_of_date FROM user_snapshots GROUP BY state
)
SELECT state, person AS email, a.email AS email_raw, tidy(first_name) AS first_name, tidy(last_name) AS last_name,
       norm_phone(phone_number) AS phone, tidy(county) AS county, tidy(zip_code) AS zip_code, tidy(role) AS role,
       tidy(source_code) AS source_code, source_codes_ever, tidy(training) AS training,
       read_timestamp(join_date) AS joined_at,
       coalesce(lower(tidy(a.source_code)) = 'previous_years', false)
           OR count(joined_at) OVER (PARTITION BY state, utc_hour(joined_at)) >= 100 AS is_bulk_upload,
       id AS portal_id, tidy(shifted) AS portal_shifted_flag, as_of_date = portal_as_of_date AS is_active,
       first_seen_date, as_of_date AS last_seen_date, portal_as_of_date
FROM ranked_accounts AS a JOIN ever USING (recency) JOIN state_dates USING (state)
