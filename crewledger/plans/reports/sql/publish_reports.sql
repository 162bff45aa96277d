SELECT 'sessions_attended' AS report, count(*) AS row_count FROM sessions_attended
UNION ALL SELECT 'sessions_attended_vs_available', count(*) FROM sessions_attended_vs_available
UNION ALL SELECT 'session_attendance_matrix', count(*) FROM session_attendance_matrix
UNION ALL SELECT 'attendance_by_discipline', count(*) FROM attendance_by_discipline
UNION ALL SELECT 'absence_hours_by_reason', count(*) FROM absence_hours_by_reason
UNION ALL SELECT 'absence_hours_total', count(*) FROM absence_hours_total
UNION ALL SELECT 'absence_reason_flags', count(*) FROM absence_reason_flags
UNION ALL SELECT 'days_by_employee', count(*) FROM days_by_employee
UNION ALL SELECT 'days_by_project', count(*) FROM days_by_project
UNION ALL SELECT 'days_by_task', count(*) FROM days_by_task
UNION ALL SELECT 'days_by_work_type', count(*) FROM days_by_work_type
UNION ALL SELECT 'days_by_location', count(*) FROM days_by_location
UNION ALL SELECT 'days_by_week', count(*) FROM days_by_week
UNION ALL SELECT 'hours_by_employee', count(*) FROM hours_by_employee
UNION ALL SELECT 'hours_by_project', count(*) FROM hours_by_project
UNION ALL SELECT 'hours_by_task', count(*) FROM hours_by_task
UNION ALL SELECT 'hours_by_work_type', count(*) FROM hours_by_work_type
UNION ALL SELECT 'hours_by_location', count(*) FROM hours_by_location
UNION ALL SELECT 'hours_by_week', count(*) FROM hours_by_week
