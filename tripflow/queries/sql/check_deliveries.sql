WITH inspected AS (
    SELECT d.delivery_id, file_month, fetched_at, http_status, count(r.delivery_id) AS num_rows,
           count(*) FILTER (payment_type IS NOT NULL AND whole_payment_type IS NULL) AS misfit_rows,
           count(*) FILTER (whole_payment_type <> payment_type) AS rounded_rows
    FROM trip_deliveries d LEFT JOIN ${rounded_reissues} r ON d.delivery_id = r.delivery_id
    GROUP BY ALL
)
SELECT delivery_id, file_month, num_rows, misfit_rows, rounded_rows,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
            WHEN misfit_rows > 0 THEN 'refused'
            WHEN row_number() OVER (
                PARTITION BY file_month, http_status, misfit_rows ORDER BY fetched_at DESC, delivery_id DESC
            ) = 1 THEN 'current'
            ELSE 'replaced' END AS verdict
FROM inspected
