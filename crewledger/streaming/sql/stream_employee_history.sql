SELECT * EXCLUDE (hist_id) FROM employee_versions
