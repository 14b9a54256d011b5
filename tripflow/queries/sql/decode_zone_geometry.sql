WITH points AS (
    SELECT objectid, locationid, polygon_no, ring_no, point_no,
           regexp_extract_all(point, '[+-]?[0-9.]+(?:[eE][+-]?\d+)?') AS numbers
    FROM ${readable_shapes},
         unnest(regexp_split_to_array(the_geom, '\)\s*\)\s*,')) WITH ORDINALITY polygons(polygon, polygon_no),
         unnest(regexp_split_to_array(polygon, '\)\s*,')) WITH ORDINALITY rings(ring, ring_no),
         unnest(string_split(ring, ',')) WITH ORDINALITY written(point, point_no)
)
SELECT objectid, locationid::BIGINT AS zone_id, polygon_no::INTEGER AS polygon_no, ring_no::INTEGER AS ring_no,
       point_no::INTEGER AS point_no, numbers[1]::DOUBLE AS x, numbers[2]::DOUBLE AS y
FROM points
WHERE len(numbers) = 2
