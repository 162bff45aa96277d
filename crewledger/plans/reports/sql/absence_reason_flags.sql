SELECT name AS employee_name,
       max(if(reason = 'EXAM', 'YES', 'NO')) AS had_exam,
       max(if(reason = 'FACULTY', 'YES', 'NO')) AS had_faculty,
       max(if(reason = 'PROJECT', 'YES', 'NO')) AS had_project,
       max(if(reason = 'GRADUATION', 'YES', 'NO')) AS had_graduation,
       max(if(reason = 'ANNUAL LEAVE', 'YES', 'NO')) AS had_annual_leave
FROM fact_absence_with_location
JOIN employees USING (employee_id)
WHERE sdate BETWEEN DATE '2025-06-24' AND DATE '2025-06-30'
GROUP BY employee_id, name
ORDER BY employee_id
