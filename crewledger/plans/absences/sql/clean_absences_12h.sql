SELECT name, reason, sdate, shour, edate, ehour, city
FROM clean_absence_rows
WHERE origin = 'table' AND city = 'Bucuresti'
