-- The absence fact with the instants at which each row starts and ends; null for an invalid clock.
SELECT *,
       CASE WHEN shour IS NULL THEN CAST(sdate AS TIMESTAMP)
            WHEN regexp_full_match(shour, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN sdate + TRY_CAST(shour AS TIME) END AS starts,
       CASE WHEN ehour IS NULL THEN CAST(edate AS TIMESTAMP)
            WHEN regexp_full_match(ehour, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN edate + TRY_CAST(ehour AS TIME) END AS ends
FROM fact_absence_with_location
