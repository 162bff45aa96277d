SELECT source_file,
       CASE WHEN count(rule) = 0 THEN 'loaded' ELSE 'aborted' END AS status,
       count(*) AS rows_read,
       count(rule) AS bad_rows,
       CASE WHEN count(rule) = 0 THEN count(*) ELSE 0 END AS rows_loaded,
       min(id_timesheet) FILTER (rule IS NOT NULL) AS first_bad_id,
       arg_min(rule, id_timesheet) FILTER (rule IS NOT NULL) AS first_rule
FROM judged_entries
WHERE origin = 'row'
GROUP BY source_file
