-- Daily history with each cell's latest reading merged in.
WITH latest AS (
    SELECT * FROM ${keyed_feed}
    QUALIFY row_number() OVER (
        PARTITION BY date, latitude, longitude ORDER BY arrived_at DESC, reading_id DESC) = 1
)
SELECT date, latitude, longitude,
    CASE WHEN stored.idx IS NULL THEN 'inserted'
         WHEN [<<latest.@>>] IS DISTINCT FROM [<<stored.@>>] THEN 'updated'
         ELSE 'kept' END AS action,
    <<latest.@>>
FROM latest LEFT JOIN ${clean:daily_history} AS stored USING (date, latitude, longitude)
UNION ALL
SELECT date, latitude, longitude, 'kept', <<@>>
FROM ${clean:daily_history} ANTI JOIN latest USING (date, latitude, longitude)
