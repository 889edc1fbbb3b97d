SELECT r.state, r.base_key, r.base_id, r.record_id, r.created_at, r.synced_at,
       read_rounded(coalesce(r.forced['incident_reports.report_id'], [r.own['report_id']])[1]) AS report_id,
       coalesce(r.forced['incident_reports.volunteer_name'], [r.own['volunteer_name']])[1] AS volunteer_name,
       coalesce(r.forced['incident_reports.volunteer_first_name'],
           [r.own['volunteer_first_name']])[1] AS volunteer_first_name,
       coalesce(r.forced['incident_reports.volunteer_last_name'],
           [r.own['volunteer_last_name']])[1] AS volunteer_last_name,
       norm_email(coalesce(r.forced['incident_reports.volunteer_email'],
           [r.own['volunteer_email']])[1]) AS volunteer_email,
       coalesce(r.forced['incident_reports.volunteer_email_raw'],
           [r.own['volunteer_email']])[1] AS volunteer_email_raw,
       norm_phone(coalesce(r.forced['incident_reports.volunteer_phone'],
           [r.own['volunteer_s_phone_number']])[1]) AS volunteer_phone,
       coalesce(r.forced['incident_reports.source'], [r.own['source']])[1] AS source,
       coalesce(r.forced['incident_reports.caller'], [r.own['caller']])[1] AS caller,
       coalesce(r.forced['incident_reports.category'], [r.own['voting_issue_category']])[1] AS category,
       coalesce(r.forced['incident_reports.voting_method'], [r.own['voting_method']])[1] AS voting_method,
       coalesce(r.forced['incident_reports.polling_place_name'],
           [r.own['polling_place_name_from_polling_place']])[1] AS polling_place_name,
       coalesce(r.forced['incident_reports.county'], [r.own['county_from_polling_place']])[1] AS county,
       coalesce(r.forced['incident_reports.description'], [r.own['notes_comments']])[1] AS description,
       read_boolean(coalesce(r.forced['incident_reports.requires_escalation'],
           [r.own['requires_escalation']])[1]) AS requires_escalation,
       read_boolean(coalesce(r.forced['incident_reports.escalation_resolved'],
           [r.own['escalation_resolved']])[1]) AS escalation_resolved,
       coalesce(r.forced['incident_reports.escalation_notes'], [r.own['escalation_notes']])[1] AS escalation_notes
FROM current_records AS r
WHERE r.base_type = 'field_report' AND r.table_key = 'incident_reports'
