SELECT file_name, CAST(line_no AS INTEGER) AS line_no, cells[1] AS name, cells[2] AS location,
       cells[3] AS dev_id, cells[4] AS data_id, cells[5] AS coord_id
FROM inbox_lines
WHERE kind = 'roster'
