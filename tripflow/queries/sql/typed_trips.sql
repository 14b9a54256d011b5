-- The first publication of every month, in the schema of the trips table.
SELECT vendorid AS vendor_id, pulocationid AS pickup_zone_id, dolocationid AS dropoff_zone_id,
       ratecodeid::DOUBLE AS rate_code_id, payment_type,
       tpep_dropoff_datetime AS dropoff_datetime, tpep_pickup_datetime AS pickup_datetime,
       trip_distance, passenger_count::DOUBLE AS passenger_count, total_amount, file_month AS partition_date
FROM raw_trips
