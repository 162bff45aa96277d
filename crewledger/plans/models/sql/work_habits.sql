-- The three features by which employees are grouped into work patterns.
WITH days AS (
    SELECT employee_id, sum(seconds) / 3600 AS hours,
           hour(min(start_date)) + minute(min(start_date)) / 60 AS first_start,
           count(*) AS entries,
           count(*) FILTER (lower(trim(work_type, ' ')) = 'remote') AS remote
    FROM valid_entries
    WHERE project_id <> 1
    GROUP BY employee_id, work_date
)
SELECT employee_id, avg(hours) AS daily_hours, avg(first_start) AS start_hour,
       sum(remote) / sum(entries) AS remote_share
FROM days
GROUP BY employee_id
