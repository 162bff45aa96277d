SELECT employee_id, employee_name, task_id, task_description,
       sum(hours_worked) AS total_hours_worked
FROM fact_timesheet
GROUP BY ALL
ORDER BY employee_id, task_id
