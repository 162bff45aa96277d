-- Staged attendance with the discipline and session label of its file.
SELECT *,
       CASE WHEN strpos(source_file, '_Session') > 1
            THEN split_part(source_file, '_Session', 1) END AS discipline,
       nullif(regexp_extract(source_file, 'Session[0-9]+'), '') AS session_label
FROM stage_attendance
