SELECT name AS employee_name,
       count(*) FILTER (discipline = 'ETL') AS etl,
       count(*) FILTER (discipline = 'PLSQL') AS plsql,
       count(*) FILTER (discipline = 'RDBMS') AS rdbms,
       count(*) FILTER (discipline = 'SDLC') AS sdlc,
       count(*) FILTER (discipline = 'DataModeling') AS datamodeling,
       count(*) FILTER (discipline = 'SoftwareArchitecture') AS softwarearchitecture
FROM fact_attendance
JOIN employees USING (employee_id)
JOIN dim_session_discipline USING (session_id)
GROUP BY name
