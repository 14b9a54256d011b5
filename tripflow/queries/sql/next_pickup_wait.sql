WITH dropoffs AS (
    SELECT dolocationid AS zone_id, tpep_dropoff_datetime AS instant FROM raw_trips
    WHERE zone_id IS NOT NULL AND instant >= '2023-01-01' AND instant < '2024-04-01'
), pickups AS (
    SELECT pulocationid AS zone_id, tpep_pickup_datetime AS instant FROM raw_trips WHERE instant < '2024-04-01'
), waits AS (
    SELECT d.zone_id, hour(d.instant) AS hour_of_day, (epoch_us(p.instant) - epoch_us(d.instant)) / 1e6 AS wait_s
    FROM dropoffs d ASOF LEFT JOIN pickups p ON d.zone_id = p.zone_id AND d.instant < p.instant
)
SELECT zone_id, hour_of_day, count(*) AS num_dropoffs, count(wait_s) AS num_followed, avg(wait_s) AS mean_wait_s,
       max(wait_s) AS max_wait_s
FROM waits
GROUP BY ALL
