SELECT id_timesheet, employee_id, work_date, count(*) AS overlap_count
FROM (SELECT unnest([first_id, second_id]) AS id_timesheet, * FROM timesheet_overlaps)
GROUP BY ALL
