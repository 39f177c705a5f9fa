WITH days AS (
    SELECT request_id, make_timestamp(epoch_us(requested_at))::DATE - 2 AS cutoff,
        unnest(generate_series(
            try_cast(periods[1] AS DATE), try_cast(periods[2] AS DATE), INTERVAL 1 DAY))::DATE AS date
    FROM ${parsed_requests}
    WHERE endpoint = 'daily' AND form = 'range'
)
SELECT request_id, cutoff,
    min(date) FILTER (date <= cutoff) AS history_start,
    max(date) FILTER (date <= cutoff) AS history_end,
    min(date) FILTER (date > cutoff) AS forecast_start,
    max(date) FILTER (date > cutoff) AS forecast_end
FROM days
GROUP BY ALL
