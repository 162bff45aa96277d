SELECT (SELECT coalesce(max(id_timesheet), 0) FROM timesheet_rows)
           + row_number() OVER (ORDER BY file_name, line_no) AS id_timesheet,
       employee_id, project_id, task_id, location, work_type,
       TIMESTAMP '2025-10-01 00:00:00' AS created_at, start_date, end_date, week_number
FROM judged_entries
WHERE origin = 'inbox' AND rule IS NULL
