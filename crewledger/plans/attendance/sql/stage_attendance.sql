SELECT * EXCLUDE (file_name, rule)
FROM judged_attendance
WHERE rule IS NULL
