SELECT * EXCLUDE (fetched_at) FROM ${forecast_rows}
