SELECT employee_id, location AS employee_location, reason, shour, ehour, sdate, edate
FROM stage_absences AS a
JOIN employees AS e ON nullif(lower(trim(a.name, ' ')), '') = lower(trim(e.name, ' '))
