-- Each accepted update once, with the columns in which it differs from the values before it.
WITH updates AS (
    SELECT DISTINCT * REPLACE (nullif(name, '') AS name, nullif(location, '') AS location)
    FROM employee_updates
), states AS (
    SELECT * REPLACE (nullif(name, '') AS name, nullif(location, '') AS location) FROM employees
    UNION ALL BY NAME
    SELECT * FROM updates
    WHERE employee_id IN (SELECT employee_id FROM employees)
      AND strlen(name) <= 100 AND coalesce(strlen(location), 0) <= 50
      AND (dev_id IS NULL
           OR dev_id IN (SELECT mentor_id FROM mentors WHERE kind = 'dev'))
      AND (data_id IS NULL
           OR data_id IN (SELECT mentor_id FROM mentors WHERE kind = 'data'))
      AND (coord_id IS NULL
           OR coord_id IN (SELECT mentor_id FROM mentors WHERE kind = 'coordinator'))
)
SELECT *, nullif(concat_ws(',',
    CASE WHEN name IS DISTINCT FROM lag(name) OVER life THEN 'name' END,
    CASE WHEN location IS DISTINCT FROM lag(location) OVER life THEN 'location' END,
    CASE WHEN dev_id IS DISTINCT FROM lag(dev_id) OVER life THEN 'dev_id' END,
    CASE WHEN data_id IS DISTINCT FROM lag(data_id) OVER life THEN 'data_id' END,
    CASE WHEN coord_id IS DISTINCT FROM lag(coord_id) OVER life THEN 'coord_id' END
), '') AS changed_columns
FROM states
WINDOW life AS (PARTITION BY employee_id ORDER BY changed_at NULLS FIRST, update_id)
QUALIFY update_id IS NOT NULL
