WITH present AS (
    SELECT latitude, longitude, count(*) FILTER (checked)::INTEGER AS n_present,
        min(date) FILTER (checked) AS first_date, max(date) FILTER (checked) AS last_date
    FROM (SELECT *, date BETWEEN '2005-01-01' AND '2021-01-04' AS checked FROM daily_history)
    GROUP BY ALL
), gaps AS (
    SELECT latitude, longitude, min(date) AS start, count(*) AS n_days
    FROM ${missing_runs} GROUP BY latitude, longitude, run
)
SELECT present.*, coalesce(sum(n_days), 0)::INTEGER AS n_missing,
    sum(if(start BETWEEN first_date AND last_date, n_days, 0))::INTEGER AS n_inner_missing,
    max(if(start BETWEEN first_date AND last_date, n_days, 0))::INTEGER AS longest_inner_gap,
    count(n_days) = 0 AS passed
FROM present LEFT JOIN gaps USING (latitude, longitude)
GROUP BY ALL
