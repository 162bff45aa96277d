SELECT DISTINCT u.update_id, u.employee_id, u.changed_at,
       CASE WHEN c.update_id IS NULL THEN 'refused'
            WHEN changed_columns IS NULL THEN 'unchanged' ELSE 'changed' END AS outcome,
       changed_columns
FROM employee_updates AS u
LEFT JOIN compared_updates AS c ON c.update_id = u.update_id
