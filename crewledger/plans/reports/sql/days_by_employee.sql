SELECT employee_id, employee_name,
       sum(days_worked) AS total_days_worked
FROM fact_timesheet
GROUP BY ALL
ORDER BY employee_id
