SELECT * FROM ${archive_requests}
