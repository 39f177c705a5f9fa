WITH points AS (
    SELECT DISTINCT request_id, latitude, longitude FROM lookup_requests
), served AS (
    SELECT [latitude, longitude] AS point, match_latitude, match_longitude, distance
    FROM points JOIN ${nearest:daily_history} USING (latitude, longitude)
)
SELECT latitude, longitude, count(point) AS n_requests, count(DISTINCT point) AS n_points,
    avg(distance) AS mean_distance, max(distance) AS max_distance,
    rank() OVER (ORDER BY count(point) DESC) AS demand_rank
FROM ${locations:daily_history}
LEFT JOIN served ON match_latitude = latitude AND match_longitude = longitude
GROUP BY latitude, longitude
