WITH states AS (
    SELECT 'load' AS writer, * FROM load_timesheets
    UNION ALL BY NAME
    SELECT 'import' AS writer, * FROM import_timesheet_files
    UNION ALL BY NAME
    SELECT 'edit' AS writer, * EXCLUDE (origin) REPLACE (edited_at AS created_at)
    FROM judged_entries
    WHERE origin = 'edit' AND rule IS NULL
)
SELECT id_timesheet, employee_id, project_id, task_id, location, work_type,
       first_value(created_at) OVER life AS created_at, start_date, end_date, week_number,
       first_value(writer) OVER life AS origin, count(edit_id) OVER life AS edit_count
FROM states
WINDOW life AS (PARTITION BY id_timesheet ORDER BY edited_at NULLS FIRST, edit_id)
QUALIFY lead(writer) OVER life IS NULL
