SELECT dayofweek(tpep_pickup_datetime) AS day_of_week_num, count(*) AS num_trips FROM raw_trips GROUP BY ALL
