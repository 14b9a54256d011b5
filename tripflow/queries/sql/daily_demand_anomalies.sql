WITH days AS (
    SELECT borough, pickup_date, count(pickup_datetime) AS num_trips
    FROM ${boroughs}
    CROSS JOIN (SELECT DATE '2023-01-01' + range::INTEGER AS pickup_date FROM range(456))
    LEFT JOIN (SELECT *, pickup_datetime::DATE AS pickup_date FROM ${described_trips}) USING (borough, pickup_date)
    GROUP BY ALL
)
SELECT d.borough, d.pickup_date, d.num_trips, avg(e.num_trips) AS usual_trips, stddev_samp(e.num_trips) AS spread,
       if(min(e.num_trips) = max(e.num_trips), NULL, (d.num_trips - usual_trips) / spread) AS z_score
FROM days d JOIN days e ON d.borough = e.borough AND d.pickup_date - e.pickup_date IN (7, 14, 21, 28, 35, 42, 49, 56)
WHERE d.pickup_date >= '2023-02-26'
GROUP BY d.borough, d.pickup_date, d.num_trips
