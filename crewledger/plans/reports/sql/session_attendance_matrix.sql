WITH visits AS (
    SELECT employee_id, discipline || ' ' || session_name AS class
    FROM fact_attendance
    JOIN dim_session_discipline USING (session_id)
)
SELECT name AS employee_name,
    max(if(class = 'ETL Session1', 'YES', 'NO')) AS etl_session1,
    max(if(class = 'ETL Session2', 'YES', 'NO')) AS etl_session2,
    max(if(class = 'ETL Session3', 'YES', 'NO')) AS etl_session3,
    max(if(class = 'PLSQL Session1', 'YES', 'NO')) AS plsql_session1,
    max(if(class = 'PLSQL Session2', 'YES', 'NO')) AS plsql_session2,
    max(if(class = 'PLSQL Session3', 'YES', 'NO')) AS plsql_session3,
    max(if(class = 'PLSQL Session4', 'YES', 'NO')) AS plsql_session4,
    max(if(class = 'PLSQL Session5', 'YES', 'NO')) AS plsql_session5,
    max(if(class = 'PLSQL Session6', 'YES', 'NO')) AS plsql_session6,
    max(if(class = 'PLSQL Session7', 'YES', 'NO')) AS plsql_session7,
    max(if(class = 'RDBMS Session1', 'YES', 'NO')) AS rdbms_session1,
    max(if(class = 'RDBMS Session2', 'YES', 'NO')) AS rdbms_session2,
    max(if(class = 'SDLC Session1', 'YES', 'NO')) AS sdlc_session1,
    max(if(class = 'DataModeling Session1', 'YES', 'NO')) AS datamodeling_session1,
    max(if(class = 'SoftwareArchitecture Session1', 'YES', 'NO')) AS softwarearchitecture_session1
FROM visits
JOIN employees USING (employee_id)
GROUP BY employee_id, name
ORDER BY employee_id
