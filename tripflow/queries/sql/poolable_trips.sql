WITH rides AS (
    SELECT DISTINCT pickup_zone_id, dropoff_zone_id, pickup_datetime, dropoff_datetime
    FROM ${described_trips}
    WHERE pickup_zone_id IS NOT NULL AND dropoff_zone_id IS NOT NULL AND duration_s IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (
        PARTITION BY pickup_zone_id, dropoff_zone_id ORDER BY pickup_datetime
        RANGE BETWEEN INTERVAL 300 SECOND PRECEDING AND INTERVAL 300 SECOND FOLLOWING
    ) - 1 AS partners
    FROM rides
)
SELECT pickup_zone_id, hour(pickup_datetime) AS hour_of_day, count(*) AS num_rides,
       count(*) FILTER (partners > 0) AS poolable_rides, sum(partners)::BIGINT AS num_partners,
       poolable_rides / num_rides AS poolable_share
FROM counted
GROUP BY pickup_zone_id, hour_of_day
