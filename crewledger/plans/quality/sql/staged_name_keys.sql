-- The key of every staged name, with the number of employees who have that key.
WITH names AS (
    SELECT 'absence' AS source, name FROM stage_absences
    UNION ALL
    SELECT 'attendance', name FROM stage_attendance
), keys AS (
    SELECT source, nullif(lower(trim(name, ' ')), '') AS name_key, count(*) AS row_count
    FROM names
    GROUP BY ALL
)
SELECT source, name_key, row_count, count(employee_id) AS employee_matches
FROM keys
LEFT JOIN employees ON lower(trim(name, ' ')) = name_key
GROUP BY ALL
