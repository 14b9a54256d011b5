-- The bounding box of every zone row and whether the Manhattan map shows it.
SELECT objectid, the_geom AS geometry, min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y,
       coalesce(min(x) <= -73.90 AND max(x) >= -74.05 AND min(y) <= 40.82 AND max(y) >= 40.70, false) AS in_view
FROM raw_zones LEFT JOIN ${decode_zone_geometry} USING (objectid)
GROUP BY ALL
