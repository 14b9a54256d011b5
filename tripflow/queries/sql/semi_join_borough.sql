SELECT * FROM ${typed_trips} WHERE pickup_zone_id IN (SELECT locationid FROM raw_zones WHERE borough = 'Manhattan')
