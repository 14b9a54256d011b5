SELECT * FROM ${request_cursor}
