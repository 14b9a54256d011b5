SELECT * EXCLUDE (body) FROM ${request_run_ledger} WHERE poll_no > (SELECT min(poll_no) FROM request_listings)
