SELECT a.id_timesheet AS first_id, b.id_timesheet AS second_id, employee_id, work_date,
       date_diff('minute', greatest(a.start_date, b.start_date), least(a.end_date, b.end_date))
           AS overlap_minutes
FROM valid_entries AS a
JOIN valid_entries AS b USING (employee_id, work_date)
WHERE first_id < second_id AND overlap_minutes > 0
