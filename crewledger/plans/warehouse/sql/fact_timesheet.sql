SELECT employee_id, e.name AS employee_name, project_id, p.description,
       task_id, t.description AS task_description, v.location, work_type,
       created_at, start_date, end_date, week_number,
       seconds / 3600 AS hours_worked, seconds / 3600 / 8 AS days_worked
FROM valid_entries AS v
JOIN employees AS e USING (employee_id)
JOIN projects AS p USING (project_id)
JOIN tasks AS t USING (task_id)
