-- The valid imported rows, with the day on which each was worked.
SELECT *, CAST(start_date AS DATE) AS work_date
FROM judged_entries
WHERE origin = 'row' AND rule IS NULL
