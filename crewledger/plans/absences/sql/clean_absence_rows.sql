-- One row per attendee of the events in the table and, with origin 'inbox', in the inbox's files.
WITH events AS (
    SELECT 'table' AS origin, * FROM calendar_events
    UNION ALL BY NAME
    SELECT 'inbox' AS origin, * FROM scan_calendar_files
), cells AS (
    SELECT origin, export_file, line_no, city, lower(summary) AS summary,
           string_split(attendee, ';') AS pieces,
           CASE WHEN city = 'Cluj' THEN sdate ELSE dtstart END AS start_cell,
           CASE WHEN city = 'Cluj' THEN edtate ELSE dtend END AS end_cell
    FROM events
    WHERE attendee <> '' AND city IN ('Bucuresti', 'Cluj', 'Pitesti')
), parts AS (
    SELECT *, generate_subscripts(pieces, 1) AS piece_no, unnest(pieces) AS piece,
           nullif(regexp_extract(start_cell, '^\s*([0-9/]+)\s+(.+)$', 1), '') AS sdate,
           nullif(regexp_extract(start_cell, '^\s*([0-9/]+)\s+(.+)$', 2), '') AS shour,
           nullif(regexp_extract(end_cell, '^\s*([0-9/]+)\s+(.+)$', 1), '') AS edate,
           nullif(regexp_extract(end_cell, '^\s*([0-9/]+)\s+(.+)$', 2), '') AS ehour
    FROM cells
)
SELECT origin, export_file, line_no, CAST(piece_no AS INTEGER) AS piece_no,
       regexp_replace(piece, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS name,
       CASE WHEN regexp_matches(summary, 'project|presentation|master') THEN 'PROJECT'
            WHEN regexp_matches(summary, 'exam|test|school|university|colocviu') THEN 'EXAM'
            WHEN regexp_matches(summary, 'leave|vacanta|concediu|vacation') THEN 'ANNUAL LEAVE'
            WHEN regexp_matches(summary, 'graduation') THEN 'GRADUATION'
            ELSE 'FACULTY' END AS reason,
       sdate,
       CASE WHEN city = 'Bucuresti'
             AND (regexp_full_match(shour, '(?i)(0?[1-9]|1[0-2])(:[0-5]\d){1,2} [AP]M')
                  OR regexp_full_match(shour, '([01]?\d|2[0-3])(:[0-5]\d){1,2}'))
            THEN strftime(try_strptime(upper(shour), [
                '%I:%M %p', '%I:%M:%S %p', '%H:%M', '%H:%M:%S'
            ]), '%H:%M')
            ELSE shour END AS shour,
       edate,
       CASE WHEN city = 'Bucuresti'
             AND (regexp_full_match(ehour, '(?i)(0?[1-9]|1[0-2])(:[0-5]\d){1,2} [AP]M')
                  OR regexp_full_match(ehour, '([01]?\d|2[0-3])(:[0-5]\d){1,2}'))
            THEN strftime(try_strptime(upper(ehour), [
                '%I:%M %p', '%I:%M:%S %p', '%H:%M', '%H:%M:%S'
            ]), '%H:%M')
            ELSE ehour END AS ehour,
       city
FROM parts
