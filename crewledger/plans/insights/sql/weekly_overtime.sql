WITH weeks AS (
    SELECT employee_id, CAST(date_trunc('week', work_date) AS DATE) AS week_start,
           sum(seconds) / 3600 AS hours_worked
    FROM valid_entries
    GROUP BY ALL
)
SELECT w.employee_id, w.week_start, w.hours_worked,
       greatest(w.hours_worked - 40, 0) AS overtime_hours,
       sum(recent.hours_worked) / 4 AS average_hours
FROM weeks AS w
JOIN weeks AS recent ON recent.employee_id = w.employee_id
 AND recent.week_start BETWEEN w.week_start - 21 AND w.week_start
GROUP BY ALL
