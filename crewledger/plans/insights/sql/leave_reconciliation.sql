WITH noons AS (
    SELECT *, unnest(generate_series(sdate, edate, INTERVAL 1 DAY)) + INTERVAL 12 HOUR AS noon
    FROM timed_absences
    WHERE reason = 'ANNUAL LEAVE'
), declared AS (
    SELECT DISTINCT employee_id, CAST(noon AS DATE) AS work_date, true AS is_declared
    FROM noons
    WHERE starts <= noon AND noon < ends AND isodow(noon) <= 5
), booked AS (
    SELECT DISTINCT employee_id, work_date, true AS is_booked
    FROM valid_entries
    WHERE project_id = 1
)
SELECT employee_id,
       count(*) FILTER (is_declared AND is_booked) AS matched_days,
       count(*) FILTER (is_booked IS NULL) AS declared_only_days,
       count(*) FILTER (is_declared IS NULL) AS booked_only_days
FROM declared
FULL JOIN booked USING (employee_id, work_date)
GROUP BY ALL
