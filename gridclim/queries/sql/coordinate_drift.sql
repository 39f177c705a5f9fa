WITH answers AS (
    SELECT 'archive' AS kind, payload_id, asked_latitude, asked_longitude, latitude, longitude
    FROM ${checked_archives} WHERE failed_check IS NULL
    UNION
    SELECT 'forecast', payload_id, asked_latitude, asked_longitude, latitude, longitude
    FROM ${forecast_rows} JOIN forecast_payloads USING (payload_id)
)
SELECT kind, asked_latitude, asked_longitude, latitude, longitude, count(*) AS n_payloads,
    sqrt((latitude - asked_latitude) ** 2 + (longitude - asked_longitude) ** 2) AS distance
FROM answers
GROUP BY kind, asked_latitude, asked_longitude, latitude, longitude
