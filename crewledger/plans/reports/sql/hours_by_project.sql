SELECT employee_id, employee_name, project_id, description,
       sum(hours_worked) AS total_hours_worked
FROM fact_timesheet
GROUP BY ALL
ORDER BY employee_id, project_id
