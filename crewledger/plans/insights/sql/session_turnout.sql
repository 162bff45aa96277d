WITH arrivals AS (
    SELECT DISTINCT session_id, first_join AS instant FROM fact_attendance
), crowds AS (
    SELECT session_id, instant, count(DISTINCT employee_id) AS present
    FROM arrivals
    JOIN fact_attendance USING (session_id)
    WHERE first_join <= instant AND instant < last_leave
    GROUP BY ALL
), peaks AS (
    SELECT * FROM crowds
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY present DESC, instant) = 1
)
SELECT session_id, discipline, session_date, count(DISTINCT employee_id) AS employee_count,
       coalesce(present, 0) AS peak_present, instant AS peak_at
FROM dim_session_discipline
LEFT JOIN fact_attendance USING (session_id)
LEFT JOIN peaks USING (session_id)
GROUP BY ALL
