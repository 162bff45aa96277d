WITH weeks AS (
    SELECT project_id, date_trunc('week', start_date) AS monday, sum(seconds) / 3600 AS hours
    FROM valid_entries
    GROUP BY ALL
), calendar AS (
    SELECT project_id, min(monday) AS first_monday,
           unnest(generate_series(min(monday), max(monday), INTERVAL 7 DAY)) AS monday
    FROM weeks
    GROUP BY project_id
), points AS (
    SELECT project_id, monday, date_diff('day', first_monday, monday) / 7 AS x,
           coalesce(hours, 0) AS y
    FROM calendar
    LEFT JOIN weeks USING (project_id, monday)
), lines AS (
    SELECT project_id, count(*) AS week_count,
           if(count(*) = 1, 0, regr_slope(y, x)) AS slope,
           if(count(*) = 1, max(y), regr_intercept(y, x)) AS intercept,
           CAST(max(monday) AS DATE) + 7 AS forecast_week
    FROM points
    GROUP BY project_id
)
SELECT *, greatest(intercept + slope * week_count, 0) AS forecast_hours FROM lines
