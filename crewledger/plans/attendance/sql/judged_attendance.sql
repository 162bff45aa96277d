-- The lines of the clean CSV files, typed, with the first rule that each breaks.
WITH lines AS (
    SELECT * FROM attendance_rows WHERE ends_with(file_name, '.csv')
), typed AS (
    SELECT file_name, first_join = 'Join Time' AS is_header,
           nullif(name, '') AS name,
           CASE WHEN regexp_full_match(first_join, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}')
                 AND first_join NOT LIKE '0000%'
                THEN try_strptime(first_join, '%Y-%m-%d %H:%M:%S') END AS first_join,
           CASE WHEN regexp_full_match(last_leave, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}')
                 AND last_leave NOT LIKE '0000%'
                THEN try_strptime(last_leave, '%Y-%m-%d %H:%M:%S') END AS last_leave,
           nullif(in_meeting_duration, '') AS in_meeting_duration,
           nullif(email, '') AS email,
           nullif(participant_id, '') AS participant_id,
           nullif(role, '') AS role,
           nullif(calculated_duration, '') AS calculated_duration,
           CASE WHEN regexp_full_match(duration_minutes, '-?(\d+\.?\d*|\.\d+)')
                THEN CAST(duration_minutes AS DOUBLE) ELSE 0 END AS duration_minutes,
           nullif(replace(file_name[:-5], 'Processed_', ''), '') AS source_file,
           TIMESTAMP '2025-10-01 00:00:00' AS etl_loaded_at
    FROM lines
)
SELECT * EXCLUDE (is_header),
       CASE WHEN is_header THEN 'header_row'
            WHEN first_join IS NULL OR last_leave IS NULL THEN 'bad_time'
            WHEN greatest(strlen(name), strlen(email), strlen(participant_id)) > 100
              OR greatest(strlen(role), strlen(source_file)) > 50
              OR greatest(strlen(in_meeting_duration), strlen(calculated_duration)) > 20
            THEN 'too_long' END AS rule
FROM typed
