WITH credited AS (
    SELECT v.employee_id, work_date, seconds,
           if(h.hist_id IS NULL, e.coord_id, h.coord_id) AS coord_id
    FROM valid_entries AS v
    JOIN employees AS e ON e.employee_id = v.employee_id
    LEFT JOIN employee_history_scd2 AS h ON h.employee_id = v.employee_id
     AND h.start_date <= v.start_date AND v.start_date < coalesce(h.end_date, 'infinity')
)
SELECT CAST(date_trunc('month', work_date) AS DATE) AS month, coord_id, name AS coordinator_name,
       count(DISTINCT employee_id) AS employee_count, sum(seconds) / 3600 AS hours_worked
FROM credited
LEFT JOIN mentors ON mentor_id = coord_id AND kind = 'coordinator'
GROUP BY ALL
