WITH bills AS (
    SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_zone_id, dropoff_zone_id, abs(total_amount) AS amount,
           count(*) FILTER (total_amount < 0) AS num_refunds, count(*) FILTER (total_amount > 0) AS num_charges
    FROM ${typed_trips}
    WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND isfinite(total_amount)
    GROUP BY ALL
)
SELECT *, least(num_refunds, num_charges) AS num_matched, num_refunds - num_matched AS open_refunds
FROM bills
WHERE num_refunds > 0
