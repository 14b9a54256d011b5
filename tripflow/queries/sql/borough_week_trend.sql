WITH weeks AS (
    SELECT borough, period, count(pickup_datetime) AS num_trips
    FROM ${boroughs}
    CROSS JOIN generate_series(TIMESTAMP '2023-01-03', TIMESTAMP '2024-03-26', INTERVAL 7 DAY) periods(period)
    LEFT JOIN ${described_trips} USING (borough, period)
    GROUP BY ALL
)
SELECT *, num_trips - lag(num_trips) OVER history AS change,
       change / nullif(lag(num_trips) OVER history, 0) AS growth,
       avg(num_trips) OVER (history ROWS 3 PRECEDING) AS mean_4_weeks,
       (sum(num_trips) OVER history)::BIGINT AS running_trips
FROM weeks
WINDOW history AS (PARTITION BY borough ORDER BY period)
