-- Imported rows, edits and inbox lines, told apart by origin, with the first rule each breaks.
WITH arrived AS (
    SELECT 'row' AS origin, * FROM timesheet_rows
    UNION ALL BY NAME
    SELECT DISTINCT 'edit' AS origin, * FROM timesheet_edits
    UNION ALL BY NAME
    SELECT 'inbox' AS origin, * FROM scan_timesheet_files
), parsed AS (
    SELECT * REPLACE (
        nullif(location, '') AS location,
        nullif(work_type, '') AS work_type,
        CASE WHEN regexp_full_match(start_date, '(?i)\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):[0-5]\d [AP]M')
              AND start_date NOT LIKE '%/0000 %'
             THEN try_strptime(upper(start_date), '%d/%m/%Y %I:%M %p') END AS start_date,
        CASE WHEN regexp_full_match(end_date, '(?i)\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):[0-5]\d [AP]M')
              AND end_date NOT LIKE '%/0000 %'
             THEN try_strptime(upper(end_date), '%d/%m/%Y %I:%M %p') END AS end_date
    )
    FROM arrived
)
SELECT e.*, CAST(week(start_date) AS INTEGER) AS week_number,
       date_diff('second', start_date, end_date) AS seconds,
       CASE WHEN start_date IS NULL OR end_date IS NULL THEN 'bad_time'
            WHEN start_date > end_date THEN 'start_after_end'
            WHEN CAST(start_date AS DATE) <> CAST(end_date AS DATE) THEN 'different_days'
            WHEN isodow(start_date) > 5 THEN 'weekend'
            WHEN pair.task_id IS NULL THEN 'bad_pair'
            WHEN who.employee_id IS NULL OR p.project_id IS NULL OR t.task_id IS NULL
            THEN 'unknown_key'
            WHEN strlen(e.location) > 10 OR strlen(work_type) > 100 THEN 'too_long' END AS rule
FROM parsed AS e
LEFT JOIN (SELECT DISTINCT * FROM project_tasks) AS pair
       ON pair.project_id = e.project_id AND pair.task_id = e.task_id
LEFT JOIN employees AS who ON who.employee_id = e.employee_id
LEFT JOIN projects AS p ON p.project_id = e.project_id
LEFT JOIN tasks AS t ON t.task_id = e.task_id
