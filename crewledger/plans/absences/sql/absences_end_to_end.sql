SELECT name, reason, sdate, shour, edate, ehour, city
FROM judged_absences
WHERE origin = 'inbox' AND rule IS NULL
