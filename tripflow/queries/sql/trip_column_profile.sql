WITH cells AS (
    SELECT *, if(isfinite(value), value, NULL) AS finite_value
    FROM (
        SELECT file_month, vendorid, pulocationid, dolocationid, ratecodeid, payment_type, trip_distance,
               passenger_count, total_amount
        FROM raw_trips
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (file_month))))
)
SELECT file_month, column_name, count(*) AS num_rows, count(*) - count(value) AS num_nulls,
       count(DISTINCT finite_value) AS num_distinct, count(*) FILTER (finite_value < 0) AS num_negative,
       min(finite_value) AS min_value, max(finite_value) AS max_value, avg(finite_value) AS mean_value
FROM cells
GROUP BY ALL
