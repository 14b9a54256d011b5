WITH gaps AS (
    SELECT vendorid AS vendor_id, lag(instant) OVER (PARTITION BY vendorid ORDER BY instant) AS gap_start,
           instant AS gap_end
    FROM (SELECT DISTINCT vendorid, tpep_pickup_datetime AS instant FROM raw_trips)
    WHERE vendorid IS NOT NULL AND instant >= '2023-01-01' AND instant < '2024-04-01'
)
SELECT vendor_id,
       (row_number() OVER (PARTITION BY vendor_id ORDER BY gap_end - gap_start DESC, gap_start))::INTEGER AS place,
       gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM gaps
WHERE gap_start IS NOT NULL
QUALIFY place <= 20
