SELECT zone, borough, the_geom AS geometry, count(*) AS num_trips
FROM raw_trips JOIN raw_zones ON pulocationid = locationid
WHERE borough = 'Manhattan' AND the_geom IS NOT NULL
GROUP BY ALL
