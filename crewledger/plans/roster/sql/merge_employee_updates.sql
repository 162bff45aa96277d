SELECT employee_id, name, location, dev_id, data_id, coord_id
FROM employee_versions
WHERE current_flag = 'Y'
UNION ALL
SELECT employee_id, nullif(name, ''), nullif(location, ''), dev_id, data_id, coord_id
FROM employees
WHERE employee_id NOT IN (SELECT employee_id FROM employee_versions)
