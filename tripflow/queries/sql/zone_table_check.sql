SELECT objectid, locationid::BIGINT AS zone_id,
       (SELECT count(*) FROM raw_zones same WHERE same.locationid = z.locationid) AS rows_with_id,
       (SELECT count(DISTINCT borough) FROM raw_zones same WHERE same.locationid = z.locationid) AS boroughs_with_id,
       (SELECT count(*) FROM raw_trips WHERE pulocationid = z.locationid) AS num_pickups,
       coalesce(borough IN ${boroughs}, false) AS requestable,
       CASE WHEN the_geom IS NULL THEN 'missing'
            WHEN objectid IN (SELECT objectid FROM ${decode_zone_geometry}) THEN 'ok'
            WHEN objectid IN (SELECT objectid FROM ${readable_shapes}) THEN 'empty'
            ELSE 'unreadable' END AS shape_state
FROM raw_zones z
