SELECT request_id,
    CASE WHEN asked.form = 'invalid' OR NOT placed THEN 'bad_request'
         WHEN count(idx) = 0 THEN 'none'
         WHEN count(idx) = 1 THEN 'row'
         ELSE 'means' END AS status,
    count(idx) AS n_rows,
    if(n_rows = 1, min(date), NULL) AS date,
    if(n_rows = 1, min(found.latitude), NULL) AS latitude,
    if(n_rows = 1, min(found.longitude), NULL) AS longitude,
    <<avg(@) AS @>>
FROM ${parsed_requests} AS asked LEFT JOIN ${found_days} AS found USING (request_id)
WHERE endpoint = 'daily'
GROUP BY request_id, asked.form, placed
