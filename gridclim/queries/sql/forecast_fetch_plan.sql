SELECT as_of, latitude, longitude, min(as_of - forecast_past_days) AS start_date,
    max(as_of + forecast_days - 1) AS end_date, count(DISTINCT config_id) AS n_configs
FROM ${config_points}
GROUP BY as_of, latitude, longitude
