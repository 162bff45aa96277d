SELECT id_timesheet, employee_id, start_date, end_date, count(*) AS spell_count,
       sum(date_diff('second', greatest(start_date, spell_start), least(end_date, spell_end)))
           / 3600 AS overlap_hours
FROM valid_entries
JOIN absence_spells USING (employee_id)
WHERE project_id <> 1 AND greatest(start_date, spell_start) < least(end_date, spell_end)
GROUP BY ALL
