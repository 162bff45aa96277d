-- Clean absences with typed dates, padded clocks and the first rule that each breaks.
WITH texts AS (
    SELECT origin, export_file, line_no, piece_no, nullif(name, '') AS name, reason, city,
        sdate AS sdate_text, shour AS shour_text, edate AS edate_text, ehour AS ehour_text,
        regexp_replace(shour, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS start_clock,
        regexp_replace(ehour, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS end_clock
    FROM clean_absence_rows
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(sdate_text, '\d\d?/\d\d?/\d{4}') AND sdate_text NOT LIKE '%0000'
             THEN CAST(try_strptime(sdate_text, '%m/%d/%Y') AS DATE) END AS sdate,
        CASE WHEN regexp_full_match(edate_text, '\d\d?/\d\d?/\d{4}') AND edate_text NOT LIKE '%0000'
             THEN CAST(try_strptime(edate_text, '%m/%d/%Y') AS DATE) END AS edate,
        CASE WHEN regexp_full_match(start_clock, '([01]?\d|2[0-3])(:[0-5]\d){1,2}')
             THEN CAST(TRY_CAST(start_clock AS TIME) AS VARCHAR)
             ELSE nullif(start_clock, '') END AS shour,
        CASE WHEN regexp_full_match(end_clock, '([01]?\d|2[0-3])(:[0-5]\d){1,2}')
             THEN CAST(TRY_CAST(end_clock AS TIME) AS VARCHAR)
             ELSE nullif(end_clock, '') END AS ehour
    FROM texts
)
SELECT *,
       CASE WHEN sdate IS NULL OR edate IS NULL THEN 'bad_date'
            WHEN strlen(name) > 100 THEN 'name_too_long'
            WHEN strlen(shour) > 10 OR strlen(ehour) > 10 THEN 'clock_too_long' END AS rule
FROM typed
