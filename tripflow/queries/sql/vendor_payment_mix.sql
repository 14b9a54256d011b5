SELECT pickup_month, vendor_id, rate_code_id::BIGINT AS rate_code_id, payment_type, count(*) AS num_trips,
       sum(total_amount) FILTER (isfinite(total_amount)) AS total_amount,
       avg(total_amount) FILTER (isfinite(total_amount)) AS mean_amount,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_month, vendor_id) AS share_of_vendor
FROM ${described_trips}
GROUP BY pickup_month, vendor_id, rate_code_id, payment_type
