SELECT * FROM staged_name_keys WHERE employee_matches <> 1
