SELECT date, latitude, longitude, false AS added, <<@>> FROM ${clean:daily_history}
UNION ALL
SELECT date, latitude, longitude, true, <<@>>
FROM ${keyed_feed} ANTI JOIN daily_history USING (date, latitude, longitude)
QUALIFY row_number() OVER (PARTITION BY date, latitude, longitude ORDER BY arrived_at, reading_id) = 1
