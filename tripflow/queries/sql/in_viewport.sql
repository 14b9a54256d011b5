SELECT zone_row, num_pickups, in_view FROM ${project_zones} JOIN ${shape_bounds} ON zone_row = objectid
