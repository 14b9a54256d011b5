WITH ranked AS (
    SELECT period, (row_number() OVER (PARTITION BY period ORDER BY count(*) DESC, locationid))::INTEGER AS place,
           locationid AS zone_id, zone, count(*) AS num_trips,
           count(*) / sum(count(*)) OVER (PARTITION BY period) AS share_of_week
    FROM ${described_trips}
    JOIN (SELECT DISTINCT ON (locationid) locationid, zone FROM raw_zones ORDER BY objectid)
      ON pickup_zone_id = locationid
    WHERE period IS NOT NULL
    GROUP BY period, locationid, zone
)
SELECT ranked.*, earlier.place AS previous_place
FROM ranked
LEFT JOIN ranked earlier ON earlier.zone_id = ranked.zone_id AND earlier.period = ranked.period - INTERVAL 7 DAY
WHERE ranked.place <= 10
