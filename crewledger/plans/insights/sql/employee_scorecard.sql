WITH worked AS (
    SELECT employee_id, sum(seconds) AS seconds FROM valid_entries GROUP BY ALL
)
SELECT employee_id, d.name AS employee_name, d.coordinator_name,
       coalesce(total_sessions_attended, 0) AS sessions_attended,
       coalesce(total_hours_absent, 0) AS hours_absent,
       coalesce(seconds, 0) / 3600 AS hours_worked,
       rank() OVER (PARTITION BY coord_id ORDER BY coalesce(seconds, 0) // 60 DESC) AS team_rank
FROM employees
JOIN dim_employee AS d USING (employee_id)
LEFT JOIN sessions_attended USING (employee_id)
LEFT JOIN absence_hours_total USING (employee_id)
LEFT JOIN worked USING (employee_id)
