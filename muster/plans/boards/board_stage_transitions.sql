WITH sightings AS (
    SELECT project_gid, task_gid, as_of_date, stage, stage_order,
           row_number() OVER (PARTITION BY project_gid, task_gid ORDER BY as_of_date)
           - row_number() OVER (PARTITION BY project_gid, task_gid, stage ORDER BY as_of_date) AS island
    FROM volunteer_tasks
), stays AS (
    SELECT project_gid, task_gid, stage, stage_order, min(as_of_date) AS arrived, max(as_of_date) AS last_seen
    FROM sightings
    GROUP BY project_gid, task_gid, stage, stage_order, island
)
SELECT project_gid, task_gid, arrived AS as_of_date, lag(last_seen) OVER task AS previous_date,
       lag(stage) OVER task AS from_stage, stage AS to_stage,
       CAST(arrived - lag(arrived) OVER task AS INTEGER) AS days_in_stage,
       CASE sign(stage_order - lag(stage_order) OVER task)
           WHEN 1 THEN 'forward' WHEN -1 THEN 'backward' ELSE 'unranked' END AS direction
FROM stays
WINDOW task AS (PARTITION BY project_gid, task_gid ORDER BY arrived)
QUALIFY previous_date IS NOT NULL
