SELECT request_id, string_split(filename, '.')[1] AS report_id FROM request_configs
