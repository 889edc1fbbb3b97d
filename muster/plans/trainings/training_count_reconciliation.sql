WITH expected AS (
    SELECT *, '/trainings/' || training_id || '/attendees' AS own_roster,
           CASE WHEN NOT has_show_page THEN []
                WHEN len(schedule_ids) = 0 THEN [own_roster]
                ELSE list_transform(schedule_ids, lambda id: own_roster || '/' || id) END AS paths
    FROM training_catalog
), counted AS (
    SELECT as_of_date, state, training_id, training_name, listed_total,
           (SELECT count(*) FROM training_signups AS s
            WHERE s.as_of_date = e.as_of_date AND s.state = e.state AND s.training_id = e.training_id) AS captured,
           len(paths) AS rosters_expected,
           (SELECT count(html) FROM kept_pages AS k
            WHERE k.as_of_date = e.as_of_date AND k.state = e.state AND list_contains(paths, path)) AS rosters_found
    FROM expected AS e
)
SELECT *, CASE WHEN rosters_expected = 0 THEN 'no_show_page' WHEN listed_total IS NULL THEN 'no_total'
               WHEN listed_total = captured THEN 'match' ELSE 'mismatch' END AS status
FROM counted
