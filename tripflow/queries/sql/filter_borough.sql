SELECT * FROM ${project_zones} WHERE borough = 'Manhattan'
