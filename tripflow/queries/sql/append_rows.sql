SELECT * FROM ${typed_trips} UNION ALL SELECT * FROM ${coerce_schema}
