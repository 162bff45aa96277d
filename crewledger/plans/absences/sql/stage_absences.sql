SELECT name, reason, sdate, shour, edate, ehour, city
FROM judged_absences
WHERE origin = 'table' AND rule IS NULL
