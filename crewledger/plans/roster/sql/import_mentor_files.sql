SELECT kind, mentor_id, name FROM mentors
UNION ALL
SELECT kind,
       (SELECT coalesce(max(mentor_id), 0) FROM mentors WHERE mentors.kind = line.kind)
           + row_number() OVER (PARTITION BY kind ORDER BY file_name, line_no),
       cells[1]
FROM inbox_lines AS line
WHERE kind IN ('coordinator', 'dev', 'data') AND strlen(cells[1]) <= 100
