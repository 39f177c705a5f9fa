WITH merged AS (
    SELECT * FROM ${merged_history} WHERE date <= DATE '2021-01-03'
), changed AS (
    SELECT isoyear(date) AS year, week(date) AS week, latitude, longitude, count(*) AS n_changed
    FROM merged WHERE action != 'kept' GROUP BY ALL
), stored AS (
    SELECT year, week, latitude, longitude, count(*) AS n_stored FROM weekly_history GROUP BY ALL
)
SELECT year, week, latitude, longitude, n_changed::INTEGER AS n_changed, n_days,
    coalesce(n_stored, 0)::INTEGER AS n_replaced, <<@>>
FROM ${iso_weeks:merged}
JOIN changed USING (year, week, latitude, longitude)
LEFT JOIN stored USING (year, week, latitude, longitude)
