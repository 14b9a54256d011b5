SELECT zone_row, num_pickups, min_x, max_x, min_y, max_y
FROM ${project_zones} JOIN ${shape_bounds} ON zone_row = objectid
