WITH snapshots AS (
    SELECT employee_id, nullif(location, '') AS original,
           unnest(generate_series(DATE '2024-06-01', DATE '2025-09-01', INTERVAL 1 MONTH)) AS taken
    FROM employees
), placed AS (
    SELECT s.employee_id, taken, if(hist_id IS NULL, original, h.location) AS location
    FROM snapshots AS s
    LEFT JOIN employee_history_scd2 AS h ON h.employee_id = s.employee_id AND start_date <= taken
    QUALIFY row_number() OVER (PARTITION BY s.employee_id, taken ORDER BY hist_id DESC) = 1
), moves AS (
    SELECT *, lag(taken) OVER life IS NOT NULL
              AND location IS DISTINCT FROM lag(location) OVER life AS moved
    FROM placed
    WINDOW life AS (PARTITION BY employee_id ORDER BY taken)
)
SELECT CAST(taken AS DATE) AS snapshot_date, location,
       count(*) AS headcount, count(*) FILTER (moved) AS moved_in
FROM moves
GROUP BY ALL
