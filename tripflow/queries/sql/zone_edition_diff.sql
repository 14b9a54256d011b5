WITH old_edition AS (
    SELECT locationid::BIGINT AS zone_id, list_sort(list([zone, borough, the_geom])) AS bag,
           list_sort(list(DISTINCT borough)) AS boroughs
    FROM raw_zones GROUP BY ALL
), new_edition AS (
    SELECT zone_id, list_sort(list([zone, borough, geometry])) AS bag, list_sort(list(DISTINCT borough)) AS boroughs
    FROM ${load_zones} GROUP BY ALL
)
SELECT zone_id, CASE WHEN o.bag IS NULL THEN 'added' WHEN n.bag IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(len(o.bag), 0) AS old_rows, coalesce(len(n.bag), 0) AS new_rows,
       o.boroughs IS DISTINCT FROM n.boroughs AS borough_changed,
       (SELECT count(*) FROM raw_trips WHERE pulocationid = zone_id) AS num_pickups
FROM old_edition o FULL JOIN new_edition n USING (zone_id)
WHERE zone_id IS NOT NULL AND o.bag IS DISTINCT FROM n.bag
