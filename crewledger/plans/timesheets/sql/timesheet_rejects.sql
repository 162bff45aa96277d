SELECT id_timesheet, source_file, rule,
       CASE rule WHEN 'start_after_end' THEN -20001 WHEN 'different_days' THEN -20002
                 WHEN 'weekend' THEN -20003 WHEN 'bad_pair' THEN -20001 END AS error_code
FROM judged_entries
WHERE origin = 'row' AND rule IS NOT NULL
