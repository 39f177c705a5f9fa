-- Each archive cell as it was first fetched.
SELECT date, latitude, longitude, payload_id, <<@>> FROM ${archive_rows}
QUALIFY row_number() OVER (PARTITION BY date, latitude, longitude ORDER BY fetched_at, payload_id) = 1
