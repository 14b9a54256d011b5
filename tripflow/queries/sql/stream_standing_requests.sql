SELECT * FROM ${answer_request_table}
