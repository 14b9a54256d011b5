SELECT period, count(*) AS num_trips, sum(passenger_count) AS passenger_count, sum(trip_distance) AS trip_distance,
       sum(total_amount) AS total_amount, week(period) AS week_number, year(period) AS year
FROM ${described_trips}
WHERE period IS NOT NULL
GROUP BY period
