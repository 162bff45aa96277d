SELECT date_value,
       CAST(year(date_value) AS INTEGER) AS year,
       CAST(month(date_value) AS INTEGER) AS month,
       CAST(day(date_value) AS INTEGER) AS day,
       rpad(upper(dayname(date_value)), 9, ' ') AS day_name,
       strftime(date_value, '%V') AS week_number
FROM (SELECT DISTINCT CAST(created_at AS DATE) AS date_value FROM valid_entries)
