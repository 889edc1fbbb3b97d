WITH routed AS (
    SELECT target_type, target_key, r.* EXCLUDE (codes_ever)
    FROM export_targets
    JOIN export_roster AS r
      ON if(target_type = 'state', state = target_key,
            list_has_any(codes_ever, list_transform(source_codes, lambda code: lower(code))))
    WHERE enabled
)
SELECT target_type, target_key, row_number() OVER (PARTITION BY target_type, target_key ORDER BY row_no) AS row_no,
       coalesce(CAST(COLUMNS(* EXCLUDE (target_type, target_key, row_no)) AS VARCHAR), '')
FROM routed
