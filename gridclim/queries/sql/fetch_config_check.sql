SELECT config_id, failed_check, history_start, history_end,
    as_of - forecast_past_days AS forecast_start, as_of + forecast_days - 1 AS forecast_end
FROM ${checked_configs} WHERE failed_check IS NULL
UNION ALL BY NAME
SELECT config_id, failed_check FROM ${checked_configs} WHERE failed_check IS NOT NULL
