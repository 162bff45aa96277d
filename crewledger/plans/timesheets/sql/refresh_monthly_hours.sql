SELECT CAST(date_trunc('month', work_date) AS DATE) AS month, employee_id, project_id,
       count(*) AS entry_count, sum(seconds) / 3600 AS hours_worked,
       max(created_at) AS last_created_at
FROM valid_entries
GROUP BY ALL
