SELECT id_timesheet, employee_id, project_id, task_id, location, work_type,
       coalesce(min(created_at) OVER entry, min(edited_at) OVER entry) AS created_at,
       start_date, end_date, week_number
FROM judged_entries
WHERE origin IN ('row', 'edit') AND rule IS NULL
WINDOW entry AS (PARTITION BY id_timesheet)
QUALIFY row_number() OVER (entry ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1
