SELECT 'timesheet_rows' AS table_name, 'employee_id' AS column_name, 'not_null' AS rule,
    count(*) AS rows_checked, count(*) FILTER (employee_id IS NULL) AS violations
FROM timesheet_rows
UNION ALL SELECT 'timesheet_rows', 'project_id', 'not_null', count(*),
    count(*) FILTER (project_id IS NULL)
FROM timesheet_rows
UNION ALL SELECT 'timesheet_rows', 'task_id', 'not_null', count(*),
    count(*) FILTER (task_id IS NULL)
FROM timesheet_rows
UNION ALL SELECT 'timesheet_rows', 'start_date', 'not_null', count(*),
    count(*) FILTER (coalesce(start_date, '') = '')
FROM timesheet_rows
UNION ALL SELECT 'timesheet_rows', 'end_date', 'not_null', count(*),
    count(*) FILTER (coalesce(end_date, '') = '')
FROM timesheet_rows
UNION ALL SELECT 'employee_updates', 'name', 'not_null', count(*),
    count(*) FILTER (coalesce(name, '') = '')
FROM employee_updates
UNION ALL SELECT 'employee_updates', 'update_id', 'primary_key', count(*),
    count(update_id) - count(DISTINCT update_id)
FROM employee_updates
UNION ALL SELECT 'timesheet_edits', 'edit_id', 'primary_key', count(*),
    count(edit_id) - count(DISTINCT edit_id)
FROM timesheet_edits
UNION ALL SELECT 'timesheet_rows', 'employee_id', 'foreign_key', count(*),
    count(employee_id) FILTER (employee_id NOT IN (SELECT employee_id FROM employees))
FROM timesheet_rows
UNION ALL SELECT 'timesheet_rows', 'project_id', 'foreign_key', count(*),
    count(project_id) FILTER (project_id NOT IN (SELECT project_id FROM projects))
FROM timesheet_rows
UNION ALL SELECT 'timesheet_rows', 'task_id', 'foreign_key', count(*),
    count(task_id) FILTER (task_id NOT IN (SELECT task_id FROM tasks))
FROM timesheet_rows
UNION ALL SELECT 'employees', 'dev_id', 'foreign_key', count(*),
    count(dev_id)
        FILTER (dev_id NOT IN (SELECT mentor_id FROM mentors WHERE kind = 'dev'))
FROM employees
UNION ALL SELECT 'employees', 'data_id', 'foreign_key', count(*),
    count(data_id)
        FILTER (data_id NOT IN (SELECT mentor_id FROM mentors WHERE kind = 'data'))
FROM employees
UNION ALL SELECT 'employees', 'coord_id', 'foreign_key', count(*),
    count(coord_id)
        FILTER (coord_id NOT IN (SELECT mentor_id FROM mentors WHERE kind = 'coordinator'))
FROM employees
UNION ALL SELECT 'timesheet_rows', 'location', 'length', count(*),
    count(*) FILTER (strlen(location) > 10)
FROM timesheet_rows
UNION ALL SELECT 'timesheet_rows', 'work_type', 'length', count(*),
    count(*) FILTER (strlen(work_type) > 100)
FROM timesheet_rows
UNION ALL SELECT 'calendar_events', 'city', 'domain', count(*),
    count(*) FILTER (city NOT IN ('Bucuresti', 'Cluj', 'Pitesti'))
FROM calendar_events
UNION ALL SELECT 'mentors', 'kind', 'domain', count(*),
    count(*) FILTER (kind NOT IN ('coordinator', 'dev', 'data'))
FROM mentors
