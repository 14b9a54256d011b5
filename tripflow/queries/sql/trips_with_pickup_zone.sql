SELECT partition_date, pickup_datetime, pickup_zone_id, dropoff_zone_id, total_amount, objectid AS zone_row, zone,
       borough, the_geom IS NOT NULL AS has_geometry
FROM ${typed_trips} LEFT JOIN raw_zones ON pickup_zone_id = locationid
