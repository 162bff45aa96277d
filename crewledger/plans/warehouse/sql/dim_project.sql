SELECT project_id, description FROM projects
