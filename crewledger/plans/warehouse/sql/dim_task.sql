SELECT task_id, description FROM tasks
