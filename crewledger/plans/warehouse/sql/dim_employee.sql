SELECT e.employee_id, e.name, e.location,
       c.name AS coordinator_name, dev.name AS dev_mentor_name, dat.name AS data_mentor_name
FROM employees AS e
LEFT JOIN mentors AS c ON c.mentor_id = e.coord_id AND c.kind = 'coordinator'
LEFT JOIN mentors AS dev ON dev.mentor_id = e.dev_id AND dev.kind = 'dev'
LEFT JOIN mentors AS dat ON dat.mentor_id = e.data_id AND dat.kind = 'data'
