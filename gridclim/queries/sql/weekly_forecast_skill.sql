WITH weeks AS ${iso_weeks:daily_history}, complete AS (
    SELECT isoyear(date) AS year, week(date) AS week, latitude, longitude, metric
    FROM ${values:daily_history} GROUP BY ALL HAVING count(*) = 7
), cases AS (
    SELECT source, year, week, metric, predicted.value - seen.value AS error
    FROM ${values:weekly_forecast} AS predicted
    JOIN ${values:weeks} AS seen USING (year, week, latitude, longitude, metric)
    SEMI JOIN complete USING (year, week, latitude, longitude, metric)
)
SELECT source, year, week, metric, count(*) AS n_cases, avg(error) AS bias, avg(abs(error)) AS mae,
    sqrt(avg(error ** 2)) AS rmse
FROM cases
GROUP BY ALL
