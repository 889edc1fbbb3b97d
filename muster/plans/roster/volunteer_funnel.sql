WITH progress AS (
    SELECT *,
           EXISTS (FROM training_signups_current AS t
                   WHERE t.status = 'ATTENDING' AND t.state = r.state AND norm_email(t.email) = r.email) AS trains,
           EXISTS (FROM quiz_responses AS q WHERE q.passed AND q.state = r.state AND q.email = r.email) AS passes,
           EXISTS (FROM checklist_submissions AS c WHERE c.state = r.state AND c.volunteer_email = r.email)
           OR EXISTS (FROM incident_reports AS i WHERE i.state = r.state AND i.volunteer_email = r.email) AS goes_out
    FROM volunteer_roster AS r
)
SELECT state, source_system, lower(source_code) AS code, count(*) AS people, count(*) FILTER (is_active) AS active,
       count(*) FILTER (is_bulk_upload) AS bulk_loaded, count(*) FILTER (trains) AS in_training,
       count(*) FILTER (passes) AS quiz_passed, count(*) FILTER (shift_count > 0) AS with_shift,
       count(*) FILTER (goes_out) AS in_field,
       count(*) FILTER (trains AND passes AND shift_count > 0 AND goes_out) AS all_steps
FROM progress
GROUP BY ALL
