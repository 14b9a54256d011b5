WITH cells AS (
    SELECT request_id, hour(pickup_datetime), dayofweek(pickup_datetime),
           sum(if(is_new, 0, weight)) AS old_count, sum(if(is_new, weight, 0)) AS new_count
    FROM (SELECT *, false AS is_new FROM ${typed_trips} UNION ALL SELECT *, true FROM ${reload_trip_months})
    JOIN ${borough_members} ON pickup_zone_id = locationid
    JOIN ${valid_requests} USING (borough)
    WHERE pickup_datetime >= start_time AND pickup_datetime < end_time
    GROUP BY ALL
)
SELECT request_id, count(*) FILTER (old_count <> new_count) AS changed_cells,
       sum(old_count)::BIGINT AS trips_before, sum(new_count)::BIGINT AS trips_after
FROM cells
GROUP BY ALL
HAVING changed_cells > 0
