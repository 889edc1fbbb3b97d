SELECT r.state, r.base_key, r.base_id, r.record_id, r.created_at, r.synced_at,
       norm_email(coalesce(r.forced['checklist_submissions.volunteer_email'],
           [if(map_contains(r.own, 'volunteer_email'), r.own['volunteer_email'], v.own['email'])])[1])
           AS volunteer_email,
       coalesce(r.forced['checklist_submissions.volunteer_email_raw'],
           [if(map_contains(r.own, 'volunteer_email'), r.own['volunteer_email'], v.own['email'])])[1]
           AS volunteer_email_raw,
       coalesce(r.forced['checklist_submissions.volunteer_name'],
           [if(map_contains(r.own, 'volunteer_name'), r.own['volunteer_name'], v.own['full_name'])])[1]
           AS volunteer_name,
       norm_phone(coalesce(r.forced['checklist_submissions.volunteer_phone'],
           [if(map_contains(r.own, 'volunteer_phone'), r.own['volunteer_phone'], v.own['phone_number'])])[1])
           AS volunteer_phone,
       coalesce(r.forced['checklist_submissions.polling_place'],
           [if(map_contains(r.own, 'polling_place'), r.own['polling_place'], p.own['polling_place'])])[1]
           AS polling_place,
       coalesce(r.forced['checklist_submissions.county'],
           [if(map_contains(r.own, 'county'), r.own['county'], p.own['county'])])[1] AS county,
       coalesce(r.forced['checklist_submissions.checklist_name'],
           [r.own['polling_place_checklist']])[1] AS checklist_name
FROM current_records AS r
LEFT JOIN (FROM current_records WHERE table_key = 'shifted_volunteers') AS v
  ON v.base_id = r.base_id
 AND v.record_id = CASE WHEN map_contains(r.own, 'volunteer') THEN r.link['volunteer']
                        WHEN map_contains(r.own, 'shifted_volunteers') THEN r.link['shifted_volunteers']
                        ELSE r.link['shifted_volunteers_copy'] END
LEFT JOIN (FROM current_records WHERE table_key = 'polling_places') AS p
  ON p.base_id = r.base_id AND p.record_id = r.link['polling_places']
WHERE r.base_type = 'field_report' AND r.table_key IN ('checklist_submissions', 'poll_monitoring_checklist')
