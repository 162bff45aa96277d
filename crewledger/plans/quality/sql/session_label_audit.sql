SELECT source_file, a.discipline, session_label, count(*) AS row_count, session_date,
       CASE WHEN a.discipline IS NULL OR session_label IS NULL THEN 'unlabelled'
            WHEN session_date IS NULL THEN 'no_session'
            WHEN count(*) FILTER (CAST(first_join AS DATE) = session_date) = 0 THEN 'wrong_day'
            ELSE 'ok' END AS status
FROM labelled_attendance AS a
LEFT JOIN dim_session_discipline AS s
       ON s.discipline = a.discipline AND session_name = session_label
GROUP BY source_file, a.discipline, session_label, session_date
