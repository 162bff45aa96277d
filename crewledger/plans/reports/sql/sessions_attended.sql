SELECT employee_id, name AS employee_name, location, coordinator_name,
       count(DISTINCT session_id) AS total_sessions_attended
FROM fact_attendance
JOIN dim_employee USING (employee_id)
GROUP BY ALL
ORDER BY employee_id
