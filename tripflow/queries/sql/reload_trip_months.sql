WITH held AS (SELECT delivery_id, file_month FROM ${check_deliveries} WHERE verdict = 'current')
SELECT * FROM ${typed_trips} WHERE partition_date NOT IN (SELECT file_month FROM held)
UNION ALL
SELECT vendorid, pulocationid, dolocationid, ratecodeid, whole_payment_type, tpep_dropoff_datetime,
       tpep_pickup_datetime, trip_distance, passenger_count, total_amount, file_month
FROM ${rounded_reissues} JOIN held USING (delivery_id)
