SELECT export_file, line_no, piece_no, rule, name,
       sdate_text AS sdate, shour_text AS shour, edate_text AS edate, ehour_text AS ehour
FROM judged_absences
WHERE origin = 'table' AND rule IS NOT NULL
