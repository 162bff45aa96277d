SELECT employee_id, session_id, first_join, last_leave,
       date_diff('second', first_join, last_leave) // 60 AS duration_minutes
FROM labelled_attendance AS a
JOIN employees AS e ON nullif(lower(trim(a.name, ' ')), '') = lower(trim(e.name, ' '))
JOIN dim_session_discipline AS s ON s.discipline = a.discipline AND session_name = session_label
