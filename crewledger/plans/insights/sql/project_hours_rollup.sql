SELECT CASE grouping(contractor, project_id, task_id)
           WHEN 0 THEN 'task' WHEN 1 THEN 'project' WHEN 3 THEN 'contractor' ELSE 'total'
       END AS level,
       contractor, project_id, task_id, count(*) AS entry_count,
       count(DISTINCT employee_id) AS employee_count, sum(seconds) / 3600 AS hours_worked
FROM valid_entries
JOIN projects USING (project_id)
GROUP BY ROLLUP (contractor, project_id, task_id)
HAVING count(*) > 0
