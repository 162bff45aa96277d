SELECT file_name, split_part(file_name, '_', 1) AS city,
       cells[list_position(header, 'SUMMARY')] AS summary,
       cells[list_position(header, 'DTSTART')] AS dtstart,
       cells[list_position(header, 'DTEND')] AS dtend,
       cells[list_position(header, 'ATTENDEE')] AS attendee,
       cells[list_position(header, 'SDATE')] AS sdate,
       cells[list_position(header, 'EDTATE')] AS edtate
FROM inbox_lines
WHERE kind = 'calendar'
