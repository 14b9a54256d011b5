SELECT * FROM ${adhoc_request_reports}
