-- Each trip once per borough that its pickup zone belongs to, with the weight that it has in reports.
SELECT borough, weight, pulocationid, total_amount, tpep_pickup_datetime AS pickup_datetime,
       hour(tpep_pickup_datetime) AS hour_of_day, dayofweek(tpep_pickup_datetime) AS day_of_week_num,
       dayname(tpep_pickup_datetime) AS day_of_week
FROM raw_trips JOIN ${borough_members} ON pulocationid = locationid
