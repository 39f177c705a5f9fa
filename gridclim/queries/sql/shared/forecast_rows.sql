SELECT payload_id, fetched_at, dates[day_no] AS date,
    make_timestamp(epoch_us(fetched_at))::DATE AS run_date,
    (dates[day_no] - run_date)::INTEGER AS lead_days,
    try_cast(answer ->> 'latitude' AS DOUBLE) AS latitude,
    try_cast(answer ->> 'longitude' AS DOUBLE) AS longitude,
    <<try_cast(json_extract_string(answer, '$.daily.@[*]')[day_no] AS DOUBLE) AS @>>
FROM (
    SELECT *, generate_subscripts(dates, 1) AS day_no
    FROM ${checked_forecasts}
    WHERE failed_check IS NULL
)
