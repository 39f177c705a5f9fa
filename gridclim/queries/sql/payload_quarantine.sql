SELECT kind, payload_id, failed_check, asked_latitude, asked_longitude,
    make_timestamp(epoch_us(fetched_at))::DATE AS fetched_on
FROM (
    SELECT 'archive' AS kind, * FROM ${checked_archives}
    UNION ALL BY NAME
    SELECT 'forecast' AS kind, * FROM ${checked_forecasts}
)
WHERE failed_check IS NOT NULL
