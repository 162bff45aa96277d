WITH totals AS (
    SELECT employee_id, reason,
           sum(date_diff('second', starts, ends) * if(reason = 'ANNUAL LEAVE', 8, 24)) AS weighted
    FROM timed_absences
    WHERE regexp_full_match(shour, '\d\d:\d\d:\d\d') AND regexp_full_match(ehour, '\d\d:\d\d:\d\d')
    GROUP BY ALL
)
SELECT employee_id, name AS employee_name, coordinator_name, reason,
       sign(weighted) * ((abs(weighted) + 432) // 864) / 100 AS total_hours_absent
FROM totals
JOIN dim_employee USING (employee_id)
ORDER BY employee_id, reason
