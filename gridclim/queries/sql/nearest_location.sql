WITH points AS (SELECT DISTINCT request_id, latitude, longitude FROM lookup_requests)
SELECT request_id, match_latitude AS latitude, match_longitude AS longitude, distance
FROM points JOIN ${nearest:daily_history} USING (latitude, longitude)
