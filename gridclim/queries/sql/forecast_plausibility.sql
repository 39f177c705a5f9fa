WITH cells AS (
    SELECT *, if(metric LIKE 'temperature%', -90, 0) AS lowest,
        CASE WHEN metric LIKE 'temperature%' THEN 60
             WHEN metric LIKE 'cloud%' THEN 100
             WHEN metric LIKE 'wind%' THEN 410
             WHEN metric = 'sunshine_duration' THEN 86400
             WHEN metric = 'precipitation_sum' THEN 5500
             ELSE 168 END AS highest
    FROM ${clean:weekly_forecast} UNPIVOT INCLUDE NULLS (value FOR metric IN (<<@>>))
)
SELECT source, year, metric, count(value) AS n_values,
    count(*) FILTER (value < lowest) AS n_too_low, count(*) FILTER (value > highest) AS n_too_high
FROM cells
GROUP BY ALL
