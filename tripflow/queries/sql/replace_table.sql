SELECT * FROM ${coerce_schema}
