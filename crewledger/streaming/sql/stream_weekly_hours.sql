SELECT project_id, CAST(date_trunc('week', work_date) AS DATE) AS week_start,
       count(*) AS entry_count, sum(seconds) / 3600 AS hours_worked
FROM valid_entries
GROUP BY ALL
