WITH judged AS (
    SELECT partition_date AS file_month,
           CASE WHEN duration_s IS NULL THEN 'no_time'
                WHEN duration_s < 0 THEN 'reversed'
                WHEN pickup_month <> partition_date THEN 'other_month'
                WHEN (pickup_zone_id IN (SELECT locationid FROM raw_zones)
                      AND dropoff_zone_id IN (SELECT locationid FROM raw_zones)) IS NOT TRUE THEN 'unknown_zone'
                WHEN (isfinite(trip_distance) AND trip_distance >= 0
                      AND isfinite(total_amount) AND total_amount >= 0) IS NOT TRUE THEN 'bad_measure'
                ELSE 'clean' END AS verdict
    FROM ${described_trips}
)
SELECT *, count(*) AS num_trips FROM judged GROUP BY ALL
