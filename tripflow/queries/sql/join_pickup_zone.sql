SELECT t.*, locationid::BIGINT AS zone_id, zone, borough, objectid AS zone_row
FROM ${typed_trips} t LEFT JOIN raw_zones ON pickup_zone_id = locationid
