-- The daily forecast as each run day would store it.
SELECT run_date, date, latitude, longitude, <<@>> FROM ${forecast_rows}
WHERE lead_days BETWEEN -1 AND 15
QUALIFY row_number() OVER (
    PARTITION BY run_date, date, latitude, longitude ORDER BY fetched_at DESC, payload_id DESC
) = 1
