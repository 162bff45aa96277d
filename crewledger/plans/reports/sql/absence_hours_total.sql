WITH totals AS (
    SELECT employee_id, sum(date_diff('second', starts, ends)) AS seconds
    FROM timed_absences
    GROUP BY ALL
)
SELECT employee_id, name AS employee_name, coordinator_name,
       sign(seconds) * ((abs(seconds) + 18) // 36) / 100 AS total_hours_absent
FROM totals
JOIN dim_employee USING (employee_id)
ORDER BY employee_id
