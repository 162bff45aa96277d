WITH RECURSIVE mentored AS (
    SELECT employee_id, kind, mentor_id
    FROM employees JOIN mentors ON kind = 'dev' AND mentor_id = dev_id
    UNION ALL
    SELECT employee_id, kind, mentor_id
    FROM employees JOIN mentors ON kind = 'data' AND mentor_id = data_id
), links AS (
    SELECT DISTINCT a.employee_id AS one, b.employee_id AS other
    FROM mentored AS a JOIN mentored AS b USING (kind, mentor_id)
), reached(employee_id, origin) AS (
    SELECT employee_id, employee_id FROM employees
    UNION
    SELECT other, origin FROM reached JOIN links ON one = employee_id WHERE origin < other
), circles AS (
    SELECT employee_id, min(origin) AS circle_id FROM reached GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY circle_id) AS circle_size FROM circles
