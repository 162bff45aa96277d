SELECT *, (SELECT count(*) FROM dim_session_discipline) AS total_sessions_available
FROM sessions_attended
ORDER BY employee_id
