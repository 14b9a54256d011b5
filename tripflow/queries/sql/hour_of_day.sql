SELECT hour(tpep_pickup_datetime) AS hour_of_day, count(*) AS num_trips FROM raw_trips GROUP BY ALL
