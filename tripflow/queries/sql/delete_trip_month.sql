SELECT partition_date, count(*) AS num_trips, count(*) FILTER (pickup_month = '2023-06') AS june_pickups,
       sum(total_amount) AS total_amount
FROM ${described_trips}
WHERE partition_date <> '2023-06'
GROUP BY ALL
