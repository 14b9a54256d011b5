SELECT *
FROM ${stream_zone_counts} JOIN (SELECT DISTINCT * EXCLUDE (objectid) FROM ${shape_bounds}) USING (geometry)
