SELECT pickup_zone_id, dropoff_zone_id, (sum(num_trips) OVER ())::BIGINT AS all_trips, num_trips AS approx_trips
FROM ${zone_flows}
QUALIFY 500 * num_trips >= all_trips
