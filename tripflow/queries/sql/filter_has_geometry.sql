SELECT * FROM ${project_zones} WHERE geometry IS NOT NULL
