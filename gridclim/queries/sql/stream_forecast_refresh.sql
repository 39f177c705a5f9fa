SELECT date, latitude, longitude, payload_id, <<@>> FROM ${forecast_rows}
QUALIFY rank() OVER (PARTITION BY latitude, longitude ORDER BY fetched_at DESC, payload_id DESC) = 1
