SELECT 'dim_employee' AS table_name, count(*) AS row_count,
       count(DISTINCT employee_id) AS employee_count
FROM dim_employee
UNION ALL SELECT 'dim_session_discipline', count(*), NULL FROM dim_session_discipline
UNION ALL SELECT 'dim_project', count(*), NULL FROM dim_project
UNION ALL SELECT 'dim_task', count(*), NULL FROM dim_task
UNION ALL SELECT 'dim_date', count(*), NULL FROM dim_date
UNION ALL SELECT 'fact_attendance', count(*), count(DISTINCT employee_id) FROM fact_attendance
UNION ALL SELECT 'fact_absence_with_location', count(*), count(DISTINCT employee_id)
FROM fact_absence_with_location
UNION ALL SELECT 'fact_timesheet', count(*), count(DISTINCT employee_id) FROM fact_timesheet
