WITH points AS (
    SELECT *, try_cast(periods[1] AS DATE) AS date,
        if(date <= DATE '2021-01-03', 'history', 'forecast') AS tier
    FROM ${parsed_requests} WHERE endpoint = 'daily' AND form = 'single' AND placed
), asked AS (
    SELECT request_id, tier, date, match_latitude AS latitude, match_longitude AS longitude,
        metric_names
    FROM points LEFT JOIN ${daily_matches} USING (tier, latitude, longitude)
)
SELECT asked.* EXCLUDE (metric_names), idx IS NOT NULL AS found,
    <<CASE WHEN list_contains(metric_names, '@') THEN @ END AS @>>
FROM asked LEFT JOIN ${daily_tiers} USING (tier, date, latitude, longitude)
