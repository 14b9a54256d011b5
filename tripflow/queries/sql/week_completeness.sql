SELECT period, loaded.partition_date AS file_month, loaded.num_trips,
       (sum(other.num_trips) FILTER (other.partition_date <= loaded.partition_date))::BIGINT AS known_trips,
       known_trips / sum(other.num_trips) AS known_share
FROM ${sum_by_period} loaded JOIN ${sum_by_period} other USING (period)
GROUP BY 1, 2, 3
