SELECT * EXCLUDE (update_id) FROM employee_versions
