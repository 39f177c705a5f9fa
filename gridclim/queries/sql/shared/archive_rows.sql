WITH decoded AS (
    SELECT payload_id, fetched_at,
        DATE '1970-01-01' + (floor(daily.time_start / 86400) + day_no - 1)::INTEGER AS date,
        latitude, longitude, <<daily.variables[list_position(metrics, '@')][day_no] AS @>>
    FROM (
        SELECT *, generate_subscripts(daily.variables[1], 1) AS day_no
        FROM ${checked_archives}
        WHERE failed_check IS NULL
    )
)
SELECT * FROM ${clean:decoded}
