WITH offers AS (
    SELECT state, read_integer(csv['id']) AS shift_id, max(read_date(csv['date'])) AS shift_date,
           max(read_integer(csv['volunteers'])) AS capacity, max(read_integer(csv['filled'])) AS listed_filled
    FROM pulled_records
    WHERE feed = 'state_shifts' AND is_newest
    GROUP BY 1, 2
), counted AS (
    SELECT *,
           CASE WHEN state IN (SELECT state FROM judged_pulls WHERE feed = 'shift_volunteers' AND is_good) THEN (
               SELECT count(DISTINCT norm_email(email)) FROM pulled_claims AS c
               WHERE c.is_newest AND c.state = o.state AND c.shift_id = o.shift_id
           ) END AS claimed
    FROM offers AS o
    WHERE shift_id IS NOT NULL
)
SELECT *, CASE WHEN capacity < claimed THEN 0 ELSE capacity - claimed END AS open_places,
       listed_filled = claimed AS counts_agree
FROM counted
