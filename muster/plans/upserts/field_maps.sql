SELECT base_key, base_id, table_name, state, m.key AS column_name, m.value ->> '$' AS field_name
FROM upsert_targets, json_each(json_merge_patch(
    '{"email": "Email", "first_name": "First Name", "last_name": "Last Name", "phone_number": "Phone Number",
      "county": "County", "state": "State"}', if(json_type(overrides) = 'OBJECT', overrides, '{}'))) AS m
