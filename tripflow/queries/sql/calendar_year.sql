SELECT year(tpep_pickup_datetime) AS year, count(*) AS num_trips FROM raw_trips GROUP BY ALL
