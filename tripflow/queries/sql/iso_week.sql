SELECT week(tpep_pickup_datetime) AS week_number, count(*) AS num_trips FROM raw_trips GROUP BY ALL
