-- The zone ids of each borough, with the number of rows that the id has in any borough.
SELECT DISTINCT borough, locationid, count(*) OVER (PARTITION BY locationid) AS weight
FROM raw_zones
