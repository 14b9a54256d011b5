WITH bills AS (
    SELECT *,
           coalesce(isfinite(fare_amount) AND isfinite(extra) AND isfinite(tip_amount) AND isfinite(tolls_amount)
                    AND isfinite(total_amount), false) AS is_complete,
           is_complete AND abs(fare_amount + extra + tip_amount + tolls_amount - total_amount) <= 0.005 AS is_balanced,
           is_balanced AND payment_type = 1 AND fare_amount > 0 AS by_card
    FROM raw_trips
    LEFT JOIN (SELECT DISTINCT ON (locationid) locationid, borough FROM raw_zones ORDER BY objectid)
           ON pulocationid = locationid
)
SELECT file_month, borough, count(*) FILTER (is_balanced) AS balanced_bills,
       count(*) FILTER (is_complete AND NOT is_balanced) AS unbalanced_bills,
       count(*) FILTER (NOT is_complete) AS incomplete_bills,
       sum(fare_amount) FILTER (is_balanced) AS fares, sum(extra) FILTER (is_balanced) AS extras,
       sum(tip_amount) FILTER (is_balanced) AS tips, sum(tolls_amount) FILTER (is_balanced) AS tolls,
       sum(tip_amount) FILTER (by_card) / sum(fare_amount) FILTER (by_card) AS card_tip_rate
FROM bills
GROUP BY file_month, borough
