SELECT file_name, source_file, count(*) AS rows_read,
       count(*) FILTER (rule = 'header_row') AS header_rows,
       count(*) FILTER (rule = 'bad_time') AS skipped,
       count(*) FILTER (rule = 'too_long') AS rejected,
       count(*) FILTER (rule IS NULL) AS inserted
FROM judged_attendance
GROUP BY ALL
