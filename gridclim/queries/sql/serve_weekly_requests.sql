WITH points AS (
    SELECT * FROM ${parsed_requests} WHERE endpoint = 'weekly'
), matches AS (
    SELECT 'history' AS tier, * FROM ${nearest:weekly_history}
    UNION ALL
    SELECT 'forecast', * FROM ${nearest:weekly_forecast}
), stored AS (
    SELECT printf('%04d-%02d', year, week) AS period, * FROM ${weekly_tiers}
)
SELECT request_id,
    CASE WHEN points.form = 'invalid' OR NOT placed THEN 'bad_request'
         WHEN count(idx) = 0 THEN 'none'
         WHEN count(idx) = 1 THEN 'row'
         WHEN points.form = 'single' THEN 'ambiguous'
         ELSE 'means' END AS status,
    count(idx) AS n_rows,
    if(n_rows = 1, min(year), NULL) AS year,
    if(n_rows = 1, min(week), NULL) AS week,
    if(n_rows = 1, min(found.latitude), NULL) AS latitude,
    if(n_rows = 1, min(found.longitude), NULL) AS longitude,
    <<if(status = 'ambiguous', NULL, avg(@)) AS @>>
FROM points LEFT JOIN ${found_rows} AS found USING (request_id)
GROUP BY request_id, points.form, placed
