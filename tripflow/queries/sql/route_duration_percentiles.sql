WITH routes AS (
    SELECT pickup_zone_id, dropoff_zone_id, count(*) AS num_trips, list_sort(list(duration_s)) AS durations
    FROM ${described_trips}
    WHERE pickup_zone_id IS NOT NULL AND dropoff_zone_id IS NOT NULL AND duration_s > 0
    GROUP BY ALL
)
SELECT * EXCLUDE (durations), durations[ceil(50 * num_trips / 100)::BIGINT] AS p50_s,
       durations[ceil(90 * num_trips / 100)::BIGINT] AS p90_s, durations[ceil(99 * num_trips / 100)::BIGINT] AS p99_s,
       durations[-1] AS max_s
FROM routes
