SELECT lead_days, metric, count(*) AS n_cases, avg(error) AS bias, avg(abs(error)) AS mae,
    sqrt(avg(error ** 2)) AS rmse
FROM ${forecast_cases}
GROUP BY ALL
