SELECT locationid::BIGINT AS zone_id, zone, borough, the_geom AS geometry, objectid AS zone_row,
       (SELECT count(*) FROM raw_trips WHERE pulocationid = locationid) AS num_pickups
FROM raw_zones
