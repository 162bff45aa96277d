-- One row per change, valid until the employee's next one.
SELECT row_number() OVER (ORDER BY changed_at, update_id) AS hist_id, update_id,
       employee_id, name, location, dev_id, data_id, coord_id,
       changed_at AS start_date,
       lead(changed_at) OVER life AS end_date,
       CASE WHEN lead(changed_at) OVER life IS NULL THEN 'Y' ELSE 'N' END AS current_flag
FROM compared_updates
WHERE changed_columns IS NOT NULL
WINDOW life AS (PARTITION BY employee_id ORDER BY changed_at, update_id)
