-- Typed trips with their calendar fields, duration and the borough of their pickup zone's first row.
SELECT t.*, z.borough,
       strftime(pickup_datetime, '%Y-%m') AS pickup_month,
       date_trunc('week', pickup_datetime)::TIMESTAMP + INTERVAL 1 DAY AS period,
       hour(pickup_datetime) AS hour_of_day,
       dayofweek(pickup_datetime) AS day_of_week_num,
       dayname(pickup_datetime) AS day_of_week,
       (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 1e6 AS duration_s
FROM ${typed_trips} t
LEFT JOIN (SELECT DISTINCT ON (locationid) locationid, borough FROM raw_zones ORDER BY objectid) z
       ON pickup_zone_id = locationid
