WITH days AS (
    SELECT discipline, CAST(first_join AS DATE) AS session_date,
           min(first_join) AS start_time, max(last_leave) AS end_time
    FROM labelled_attendance
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY discipline NULLS LAST, session_date) AS session_id,
       discipline, session_date,
       'Session' || row_number() OVER (PARTITION BY discipline ORDER BY session_date)
           AS session_name,
       start_time, end_time
FROM days
