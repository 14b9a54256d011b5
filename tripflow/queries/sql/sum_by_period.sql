SELECT period, partition_date, count(*) AS num_trips, sum(passenger_count) AS passenger_count,
       sum(trip_distance) AS trip_distance, sum(total_amount) AS total_amount
FROM ${described_trips}
WHERE period IS NOT NULL
GROUP BY ALL
