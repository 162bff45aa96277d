SELECT id_timesheet, employee_id, coalesce(rule, 'accepted') AS outcome,
       CASE WHEN rule IS NULL THEN week_number END AS week_number,
       CASE WHEN rule IS NULL THEN seconds / 3600 END AS hours_worked
FROM judged_entries
WHERE origin = 'row'
