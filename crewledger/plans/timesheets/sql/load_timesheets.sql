SELECT id_timesheet, employee_id, project_id, task_id, location, work_type,
       created_at, start_date, end_date, week_number
FROM valid_entries
