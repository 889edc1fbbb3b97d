SELECT r.state, r.base_key, r.base_id, r.record_id, r.created_at, r.synced_at,
       coalesce(r.forced['polling_places.name'], [r.own['polling_place']])[1] AS name,
       coalesce(r.forced['polling_places.pp_name'], [r.own['pp_name']])[1] AS pp_name,
       coalesce(r.forced['polling_places.address'], [r.own['address']])[1] AS address,
       coalesce(r.forced['polling_places.city'], [r.own['city']])[1] AS city,
       coalesce(r.forced['polling_places.zip_code'], [r.own['zip']])[1] AS zip_code,
       coalesce(r.forced['polling_places.county'], [r.own['county']])[1] AS county,
       coalesce(r.forced['polling_places.notes'], [r.own['location_notes']])[1] AS notes
FROM current_records AS r
WHERE r.base_type = 'field_report' AND r.table_key = 'polling_places'
