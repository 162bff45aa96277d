SELECT * FROM employees
UNION ALL
SELECT (SELECT coalesce(max(employee_id), 0) FROM employees)
           + row_number() OVER (ORDER BY file_name, line_no),
       name, location,
       TRY_CAST(dev_id AS BIGINT), TRY_CAST(data_id AS BIGINT), TRY_CAST(coord_id AS BIGINT)
FROM scan_roster_files
WHERE strlen(name) <= 100 AND coalesce(strlen(location), 0) <= 50
  AND (dev_id IS NULL
       OR dev_id IN (SELECT CAST(mentor_id AS VARCHAR) FROM mentors WHERE kind = 'dev'))
  AND (data_id IS NULL
       OR data_id IN (SELECT CAST(mentor_id AS VARCHAR) FROM mentors WHERE kind = 'data'))
  AND (coord_id IS NULL
       OR coord_id IN (SELECT CAST(mentor_id AS VARCHAR) FROM mentors WHERE kind = 'coordinator'))
