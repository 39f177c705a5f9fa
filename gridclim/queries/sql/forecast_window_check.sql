WITH usable AS (
    SELECT *, as_of - forecast_past_days AS forecast_start,
        as_of + forecast_days - 1 AS forecast_end
    FROM ${checked_configs}
    WHERE failed_check IS NULL
), expected AS (
    SELECT config_id, latitude, longitude,
        unnest(generate_series(forecast_start, forecast_end, INTERVAL 1 DAY))::DATE AS date
    FROM usable
    JOIN (SELECT DISTINCT latitude, longitude FROM daily_forecast)
        ON latitude BETWEEN south AND north AND longitude BETWEEN west AND east
)
SELECT config_id, forecast_start, forecast_end,
    count(DISTINCT (latitude, longitude)) FILTER (date IS NOT NULL) AS n_locations,
    count(date) FILTER (idx IS NULL) AS n_missing,
    count(DISTINCT (latitude, longitude)) FILTER (date IS NOT NULL AND idx IS NULL) AS n_incomplete,
    min(date) FILTER (idx IS NULL) AS first_missing,
    n_locations > 0 AND n_missing = 0 AS passed
FROM usable
LEFT JOIN expected USING (config_id)
LEFT JOIN daily_forecast USING (latitude, longitude, date)
GROUP BY config_id, forecast_start, forecast_end
