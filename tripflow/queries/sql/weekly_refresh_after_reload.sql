WITH refreshed AS (
    SELECT date_trunc('week', pickup_datetime)::TIMESTAMP + INTERVAL 1 DAY AS period, count(*) AS num_trips,
           sum(passenger_count) AS passenger_count, sum(trip_distance) AS trip_distance,
           sum(total_amount) AS total_amount
    FROM ${reload_trip_months}
    WHERE pickup_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT refreshed.*, coalesce(earlier.num_trips, 0) AS previous_trips
FROM refreshed LEFT JOIN ${weekly_totals} earlier USING (period)
