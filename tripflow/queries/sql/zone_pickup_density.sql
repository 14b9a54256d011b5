WITH edges AS (
    SELECT *, x - first(x) OVER ring AS dx, y - first(y) OVER ring AS dy,
           lead(x) OVER ring - first(x) OVER ring AS next_dx, lead(y) OVER ring - first(y) OVER ring AS next_dy
    FROM ${decode_zone_geometry}
    WHERE objectid IN (SELECT min(objectid) FROM raw_zones GROUP BY locationid, the_geom)
    WINDOW ring AS (PARTITION BY objectid, polygon_no, ring_no ORDER BY point_no)
), rings AS (
    SELECT zone_id, objectid, polygon_no, ring_no, abs(sum(dx * next_dy - next_dx * dy)) / 2 AS area
    FROM edges GROUP BY ALL
), zones AS (
    SELECT zone_id::INTEGER AS zone_id, sum(if(ring_no = 1, area, -area)) * 84.3 * 111.0 AS area_km2
    FROM rings WHERE zone_id IS NOT NULL GROUP BY rings.zone_id
)
SELECT zone_id, area_km2, count(pulocationid) AS num_pickups, num_pickups / area_km2 AS pickups_per_km2
FROM zones LEFT JOIN raw_trips ON pulocationid = zone_id
WHERE area_km2 > 0
GROUP BY zone_id, area_km2
