SELECT id_timesheet, employee_id,
       first_value(id_timesheet) OVER same_key AS kept_id,
       end_date = first_value(end_date) OVER same_key AS same_end
FROM valid_entries
WINDOW same_key AS (PARTITION BY employee_id, project_id, task_id, start_date ORDER BY id_timesheet)
QUALIFY id_timesheet <> kept_id
