WITH all_projects AS (
    SELECT * FROM projects
    UNION ALL
    SELECT * FROM (VALUES (1, 'myself', 'concediu'), (2, 'academy', 'training')) AS seed(id)
    WHERE id NOT IN (SELECT project_id FROM projects)
), all_tasks AS (
    SELECT * FROM tasks
    UNION ALL
    SELECT * FROM (VALUES (1, 'concediu'), (2, 'training')) AS seed(id)
    WHERE id NOT IN (SELECT task_id FROM tasks)
), all_pairs AS (
    SELECT * FROM project_tasks UNION VALUES (1, 1), (2, 2)
)
SELECT project_id, task_id, contractor, p.description, t.description AS task_description
FROM all_pairs
JOIN all_projects AS p USING (project_id)
JOIN all_tasks AS t USING (task_id)
