SELECT zone, the_geom AS geometry,
       count(*) FILTER (is_new) AS num_trips, count(*) FILTER (NOT is_new) AS previous_trips
FROM (SELECT *, false AS is_new FROM ${typed_trips} UNION ALL SELECT *, true FROM ${reload_trip_months})
JOIN raw_zones ON pickup_zone_id = locationid
WHERE borough = 'Manhattan' AND the_geom IS NOT NULL
GROUP BY ALL
HAVING num_trips > 0
