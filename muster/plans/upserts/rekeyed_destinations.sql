WITH judged AS (
    SELECT base_key, record_id, key AS old_key, norm_email(key) AS email,
           CASE WHEN email IS NULL THEN 'no_key'
                WHEN count(*) OVER (PARTITION BY base_key, email) > 1 THEN 'needs_merge'
                WHEN key = email THEN 'keep' ELSE 'rekey' END AS action
    FROM destination_keys
    WHERE is_current
)
SELECT base_key, record_id, old_key, if(action = 'rekey', email, old_key) AS new_key, action FROM judged
