-- Each session after an employee's first in its discipline, and whether they missed it.
WITH enrolled AS (
    SELECT employee_id, discipline, min(session_date) AS first_attended
    FROM fact_attendance
    JOIN dim_session_discipline USING (session_id)
    GROUP BY ALL
)
SELECT e.employee_id, s.session_id, s.discipline, session_date,
       NOT EXISTS (
           SELECT 1 FROM fact_attendance AS f
           WHERE f.employee_id = e.employee_id AND f.session_id = s.session_id
       ) AS missed
FROM enrolled AS e
JOIN dim_session_discipline AS s ON s.discipline = e.discipline AND session_date > first_attended
