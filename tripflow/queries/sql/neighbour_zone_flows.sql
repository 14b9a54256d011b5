WITH points AS (SELECT DISTINCT zone_id::INTEGER AS zone_id, x, y FROM ${decode_zone_geometry}),
pairs AS (
    SELECT a.zone_id AS zone_a, b.zone_id AS zone_b, count(*) AS shared_points
    FROM points a JOIN points b USING (x, y)
    WHERE a.zone_id < b.zone_id
    GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM raw_trips WHERE pulocationid = zone_a AND dolocationid = zone_b) AS trips_a_to_b,
       (SELECT count(*) FROM raw_trips WHERE pulocationid = zone_b AND dolocationid = zone_a) AS trips_b_to_a
FROM pairs
WHERE shared_points > 1
