WITH neighbours AS (
    SELECT employee_id, work_date,
           lag(work_date) OVER (PARTITION BY employee_id ORDER BY work_date) AS previous
    FROM (SELECT DISTINCT employee_id, work_date FROM valid_entries)
), unbooked AS (
    SELECT *, CAST(unnest(range(previous + 1, work_date, INTERVAL 1 DAY)) AS DATE) AS free_day
    FROM neighbours
)
SELECT employee_id, min(free_day) AS gap_start, max(free_day) AS gap_end, count(*) AS missing_days
FROM unbooked
WHERE isodow(free_day) <= 5
GROUP BY employee_id, work_date
