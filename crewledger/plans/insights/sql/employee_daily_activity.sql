WITH spell_days AS (
    SELECT *, unnest(range(date_trunc('day', spell_start), spell_end, INTERVAL 1 DAY)) AS midnight
    FROM absence_spells
), activity AS (
    SELECT employee_id, work_date AS activity_date, seconds AS worked FROM valid_entries
    UNION ALL BY NAME
    SELECT employee_id, CAST(first_join AS DATE) AS activity_date, session_id, duration_minutes
    FROM fact_attendance
    UNION ALL BY NAME
    SELECT employee_id, CAST(midnight AS DATE) AS activity_date,
           date_diff('second', greatest(spell_start, midnight),
                     least(spell_end, midnight + INTERVAL 1 DAY)) AS away
    FROM spell_days
)
SELECT employee_id, activity_date,
       coalesce(sum(worked), 0) / 3600 AS hours_worked,
       count(DISTINCT session_id) AS sessions_attended,
       CAST(coalesce(sum(duration_minutes), 0) AS BIGINT) AS training_minutes,
       coalesce(sum(away), 0) / 3600 AS hours_absent
FROM activity
GROUP BY ALL
