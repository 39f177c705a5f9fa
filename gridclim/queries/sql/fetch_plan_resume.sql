WITH planned_days AS (
    SELECT latitude, longitude, start_date, end_date,
        start_date + unnest(range(n_days))::INTEGER AS date
    FROM (SELECT DISTINCT * EXCLUDE (config_id) FROM ${archive_requests})
), landed_days AS (
    SELECT DISTINCT asked_latitude AS latitude, asked_longitude AS longitude, date, true AS landed
    FROM ${archive_rows} JOIN archive_payloads USING (payload_id)
)
SELECT latitude, longitude, start_date, end_date, count(landed)::INTEGER AS n_landed,
    CASE count(landed) WHEN 0 THEN 'open' WHEN count(*) THEN 'done' ELSE 'started' END AS state,
    min(date) FILTER (landed IS NULL) AS resume_from
FROM planned_days LEFT JOIN landed_days USING (latitude, longitude, date)
GROUP BY latitude, longitude, start_date, end_date
