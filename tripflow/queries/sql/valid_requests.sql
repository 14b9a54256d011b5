-- The valid rows of the request table, with their times parsed.
SELECT * FROM request_configs JOIN ${validate_requests} USING (request_id) WHERE error IS NULL
