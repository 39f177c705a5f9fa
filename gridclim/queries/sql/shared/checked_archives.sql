SELECT DISTINCT *,
    CASE
        WHEN daily IS NULL THEN 'data'
        WHEN (isfinite(latitude::VARCHAR::DOUBLE) AND isfinite(longitude::VARCHAR::DOUBLE))
            IS NOT TRUE THEN 'location'
        WHEN (daily.step_seconds = 86400 AND daily.time_start < daily.time_end) IS NOT TRUE
            THEN 'axis'
        WHEN (len(metrics) > 0 AND len(metrics) = len(list_filter(
            [<<'@'>>], lambda name: list_contains(metrics, name)))) IS NOT TRUE THEN 'metrics'
        WHEN (len(daily.variables) = len(metrics) AND len(metrics) = len(list_filter(
            daily.variables,
            lambda series: len(series) = ceil((daily.time_end - daily.time_start) / 86400)
        ))) IS NOT TRUE THEN 'values'
    END AS failed_check
FROM archive_payloads
