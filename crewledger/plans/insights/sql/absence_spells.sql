WITH absences AS (
    SELECT * FROM timed_absences WHERE ends > starts
), openings AS (
    SELECT DISTINCT employee_id, starts AS spell_start
    FROM absences AS a
    WHERE NOT EXISTS (
        SELECT 1 FROM absences AS b
        WHERE b.employee_id = a.employee_id AND b.starts < a.starts AND b.ends >= a.starts
    )
)
SELECT a.employee_id, spell_start, max(ends) AS spell_end,
       date_diff('second', spell_start, max(ends)) / 3600 AS hours,
       count(*) AS absence_count,
       string_agg(DISTINCT reason, ',' ORDER BY reason) AS reasons
FROM absences AS a
ASOF JOIN openings AS o ON o.employee_id = a.employee_id AND a.starts >= o.spell_start
GROUP BY a.employee_id, spell_start
