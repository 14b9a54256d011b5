WITH rides AS (SELECT * FROM ${typed_trips} WHERE pickup_datetime < dropoff_datetime),
levels AS (
    SELECT instant, (sum(sum(change)) OVER (ORDER BY instant))::BIGINT AS under_way
    FROM (
        SELECT pickup_datetime AS instant, 1 AS change FROM rides
        UNION ALL SELECT dropoff_datetime, -1 FROM rides
        UNION ALL SELECT range, 0 FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2024-04-01', INTERVAL 1 DAY)
    )
    GROUP BY instant
)
SELECT instant::DATE AS trip_date, first(under_way ORDER BY instant) AS at_midnight, max(under_way) AS peak_trips,
       first(instant ORDER BY under_way DESC, instant) AS peak_time
FROM levels
WHERE instant >= '2023-01-01' AND instant < '2024-04-01'
GROUP BY ALL
