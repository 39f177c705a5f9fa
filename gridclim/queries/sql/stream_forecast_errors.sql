SELECT payload_id, reading_id, date, latitude, longitude, lead_days,
    predicted.temperature_2m_mean - seen.temperature_2m_mean AS temperature_error
FROM ${forecast_rows} AS predicted JOIN ${keyed_feed} AS seen USING (date, latitude, longitude)
WHERE temperature_error IS NOT NULL
  AND arrived_at BETWEEN fetched_at AND fetched_at + INTERVAL 720 HOUR
