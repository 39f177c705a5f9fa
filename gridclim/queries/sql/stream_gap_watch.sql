WITH seen AS (
    SELECT DISTINCT latitude, longitude, date, true AS came
    FROM ${keyed_feed} WHERE date >= DATE '2020-11-18'
), expected AS (
    SELECT latitude, longitude,
        unnest(generate_series(DATE '2020-11-18', max(date), INTERVAL 1 DAY))::DATE AS date
    FROM seen GROUP BY latitude, longitude
)
SELECT latitude, longitude, max(date) AS last_date, count(came)::INTEGER AS n_days,
    count(*) FILTER (came IS NULL)::INTEGER AS n_missing,
    min(date) FILTER (came IS NULL) AS first_missing,
    (max(max(date)) OVER () - max(date))::INTEGER AS days_behind
FROM expected LEFT JOIN seen USING (latitude, longitude, date)
GROUP BY latitude, longitude
