WITH events AS (
    SELECT city, count(*) AS events_read,
           count(*) FILTER (coalesce(attendee, '') = '') AS no_attendee
    FROM calendar_events
    WHERE city IN ('Bucuresti', 'Cluj', 'Pitesti')
    GROUP BY city
)
SELECT e.city, events_read, no_attendee,
       count(piece_no) AS clean_rows,
       count(*) FILTER (rule = 'bad_date') AS skipped,
       count(*) FILTER (rule <> 'bad_date') AS rejected,
       count(piece_no) FILTER (rule IS NULL) AS inserted
FROM events AS e
LEFT JOIN judged_absences AS a ON a.city = e.city AND a.origin = 'table'
GROUP BY ALL
