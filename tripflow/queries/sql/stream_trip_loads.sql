SELECT partition_date, delivery_id, count(*) AS num_trips, sum(passenger_count) AS passenger_count,
       sum(trip_distance) AS trip_distance, sum(total_amount) AS total_amount
FROM ${reload_trip_months}
LEFT JOIN ${check_deliveries} ON file_month = partition_date AND verdict = 'current'
GROUP BY ALL
