WITH taken AS (
    SELECT DISTINCT employee_id, discipline
    FROM fact_attendance
    JOIN dim_session_discipline USING (session_id)
)
SELECT t.employee_id, s.session_id, s.discipline, session_date,
       EXISTS (
           SELECT 1 FROM absence_spells AS a
           WHERE a.employee_id = t.employee_id
             AND spell_start <= s.start_time AND s.start_time < spell_end
       ) AS excused
FROM taken AS t
JOIN dim_session_discipline AS s ON s.discipline = t.discipline
ANTI JOIN fact_attendance AS f ON f.employee_id = t.employee_id AND f.session_id = s.session_id
