WITH sides AS (
    SELECT 'before' AS side, * FROM load_timesheets
    UNION ALL
    SELECT 'after', * FROM merge_timesheet_edits
), entries AS (
    SELECT CAST(date_trunc('month', start_date) AS DATE) AS month, project_id, id_timesheet,
           max(date_diff('minute', start_date, end_date)) FILTER (side = 'before') AS was,
           max(date_diff('minute', start_date, end_date)) FILTER (side = 'after') AS became
    FROM sides
    GROUP BY ALL
)
SELECT month, project_id, contractor,
       count(*) - count(was) AS entries_added,
       count(*) - count(became) AS entries_removed,
       count(*) FILTER (was <> became) AS entries_resized,
       coalesce(sum(was), 0) / 60 AS hours_before,
       coalesce(sum(became), 0) / 60 AS hours_after,
       CAST(coalesce(sum(became), 0) - coalesce(sum(was), 0) AS BIGINT) AS minutes_change
FROM entries
JOIN projects USING (project_id)
GROUP BY month, project_id, contractor
