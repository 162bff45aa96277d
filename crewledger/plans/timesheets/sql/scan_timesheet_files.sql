WITH lines AS (
    SELECT *, [
        CASE WHEN regexp_full_match(cell, '\s*[+-]?\d+\s*') THEN TRY_CAST(cell AS BIGINT) END
        FOR cell IN cells
    ] AS ids
    FROM inbox_lines
    WHERE kind = 'timesheet'
)
SELECT file_name, CAST(line_no AS INTEGER) AS line_no,
       ids[1] AS employee_id, ids[2] AS project_id, ids[3] AS task_id,
       cells[4] AS location, cells[5] AS work_type, cells[6] AS start_date, cells[7] AS end_date
FROM lines
