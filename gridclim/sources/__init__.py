"""I/O and validation for landed payloads, CSV files, the daily feed and the table store."""
